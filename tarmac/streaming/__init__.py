"""Structured Streaming jobs over the flight topic.

Every job reads the topic from its earliest record, decodes messages with the
batch operators, quarantines rejects through its own exactly-once file sink,
and keeps its result current after each trigger.  Checkpoints live under a
folder given by the caller, so a stopped job resumes where it left off and a
replayed micro-batch rewrites, never duplicates, what it wrote before.
"""
