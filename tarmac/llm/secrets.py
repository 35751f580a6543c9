"""Secret scans over versioned texts, with a ledger of what was scanned already.

Every version of a text is addressed by the hash of its content.  The ledger
has one row for each content and rule version that was scanned, with the spans
found, so a scan touches only the pairs it lacks: a new text is scanned by all
rules, a changed rule scans each known text once, and copies cost nothing.
Findings are then joined to every path that holds the content.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret; a match counts if its group ``measured`` has ``least`` characters."""

    kind: str
    version: int
    pattern: str
    measured: int
    least: int


# Assignments of a value to a telling name, cloud access keys, and long hexadecimal values.
# The last two patterns state their least length themselves: their matches are whole runs.
RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", 1, r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
)
_SPANS = "array<struct<start:bigint,end:bigint>>"
LEDGER = f"blob string, kind string, version int, spans {_SPANS}"


def _spans(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive), in characters, of the rule's matches from left to right."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, 0).alias("match"),
                         F.regexp_extract_all(text, pattern, rule.measured).alias("value"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(F.length(part["value"]) >= rule.least, F.concat(done["spans"], found)).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast(_SPANS)
    walked = F.aggregate(parts, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), step)["spans"]
    return F.when(text.rlike(rule.pattern), walked).otherwise(none)


def _address(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def scan(versions: DataFrame, ledger: DataFrame | None = None, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the contents and rule versions that ``ledger`` lacks; append the result to it.

    Returns one row per newly scanned content and rule (blob, kind, version,
    spans), also where nothing was found.  A null text counts as an empty one.
    """
    blobs = (versions.select(_address(text).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("content"))
             .groupBy("blob").agg(F.first("content").alias("content")))
    wanted = [f"{r.kind}@{r.version}" for r in rules]
    if ledger is None:
        due = blobs.withColumn("due", F.array(*map(F.lit, wanted)))
    else:
        known = ledger.groupBy("blob").agg(F.collect_set(F.concat_ws("@", "kind", "version")).alias("known"))
        due = blobs.join(known, "blob", "left").withColumn(
            "due", F.array_except(F.array(*map(F.lit, wanted)), F.coalesce("known", F.array().cast("array<string>")))).where("size(due) > 0")
    entries = [F.when(F.array_contains("due", name), F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), _spans(F.col("content"), r).alias("spans")))
               for name, r in zip(wanted, rules)]
    return due.select("blob", F.inline(F.array_compact(F.array(*entries))))


def findings(versions: DataFrame, ledger: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets`` to every row of ``versions``: what the current rules found in its text.

    The spans (start, rank, end, kind) are in order of their start, then of the
    rules; a row without any has an empty list.
    """
    rank = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(f"{r.kind}@{r.version}"), F.lit(i))))
    found = (ledger.withColumn("rank", rank[F.concat_ws("@", "kind", "version")]).where("rank IS NOT NULL AND size(spans) > 0")
             .groupBy(F.col("blob").alias("_blob")).agg(F.flatten(F.collect_set(F.transform("spans", lambda s: F.struct(
                 s["start"].alias("start"), F.col("rank"), s["end"].alias("end"), F.col("kind"))))).alias("_found")))
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>")
    joined = versions.withColumn("_address", _address(text)).join(found, F.col("_address") == F.col("_blob"), "left")
    return joined.select(*(F.col(f"`{c}`") for c in versions.columns), F.array_sort(F.coalesce("_found", none)).alias("secrets"))


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with every stretch that ``secrets`` cover replaced by ``mark``."""
    def step(done: Column, span: Column) -> Column:
        apart = F.concat(done["text"], F.substring(text, done["at"] + 1, span["start"].cast("int") - done["at"]), F.lit(mark))
        return F.struct(F.greatest(done["at"], span["end"].cast("int")).alias("at"),
                        F.when((span["start"] >= done["at"]), apart).otherwise(done["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    whole = F.aggregate(secrets, start, step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, whole).otherwise(text)
