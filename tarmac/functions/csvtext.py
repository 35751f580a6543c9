"""Splitting CSV text lines into fields inside Spark.

A field runs to the next comma outside double quotes (``""`` inside quotes
stands for one quote), or to the end of the line if its quotes never close.  Fields are separated by commas that lie
outside quotes; a trailing comma adds one empty field.  Prefixing the line
with a comma makes every field start at a comma, so the pattern never has to
match an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stretches without comma or quote, and quoted stretches; a torn line may end inside quotes.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'


def csv_fields(line: Column) -> Column:
    """ARRAY<STRING> of the raw fields of a line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def count_csv_fields(line: Column) -> Column:
    """Number of fields of a line, counting commas outside quotes."""
    return F.size(csv_fields(line))


def csv_value(field: Column) -> Column:
    """Field text with surrounding quotes removed and doubled quotes made single."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field, r'^"|"$', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)
