"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator on plain DataFrames; ``queries`` applies them
to a folder of tables.  Nothing outside this subpackage imports it.
"""
