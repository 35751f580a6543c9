"""Raw monthly CSV files as text lines, parsed inside Spark.

A file is all lines with one file key; line 1 is its header.  Files name
their columns in different orders, so every data line is mapped to columns
by the header of its own file: the header's column positions are computed
once per file and joined to the lines on the file key.  Splitting, unquoting
and type conversion are built-in column expressions, so parsing runs in the
JVM in parallel over all lines of all files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions import csv_fields, csv_value
from tarmac.operators.joins import checked_broadcast
from tarmac.schema import KEPT_RAW_NAMES, RECORD_COLUMNS
from tarmac.session import stored_copy


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines of every file under ``folder`` as (file_path, line_no, line).

    Large files are split into blocks read by different tasks.  A line's
    number is the count of lines in earlier blocks of its file plus its index
    within its block; the per-block counts form a small table (one row per
    block), so no file is ever gathered into one task.  Spark may cut the files
    differently each time it reads them, so the lines are copied once to the
    shared checkpoint folder, and both counts and lines come from that copy.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").text(folder)
           .select(F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_id"),
                   F.col("value").alias("line")))
    raw = stored_copy(raw, "lines")
    blocks = raw.groupBy("file_path", "_block").agg(F.min("_id").alias("_first"),
                                                    F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.select("file_path", "_block", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = raw.join(checked_broadcast(blocks), ["file_path", "_block"])
    line_no = F.col("_offset") + (F.col("_id") - F.col("_first")) + 1
    return numbered.select("file_path", line_no.cast("bigint").alias("line_no"), "line")


def _names(line: Column) -> Column:
    return F.transform(csv_fields(line), csv_value)


def _convert(text: Column, dtype: T.DataType) -> Column:
    """Field text to the column type; numbers such as ``'1548.00'`` become INT."""
    if isinstance(dtype, T.IntegerType):
        d = text.try_cast("double")
        return F.when(d == F.floor(d), d.try_cast("int"))
    if isinstance(dtype, T.DoubleType):
        return text.try_cast("double")
    if isinstance(dtype, T.DateType):
        return F.try_to_date(text, "yyyy-MM-dd")
    return text


def is_data_file(path: Column) -> Column:
    return path.endswith(".csv")


def parsed_lines(lines: DataFrame, keys: Sequence[str] = ("file_path",),
                 columns: Sequence[tuple[str, T.DataType]] = tuple(RECORD_COLUMNS),
                 header_lines: DataFrame | None = None) -> DataFrame:
    """Parse data lines by their file's header, one row per line.

    A row has the keys, ``line_no`` and the typed ``columns`` (absent columns are
    null).  A line whose field count differs from its header's has the reason
    ``field_count`` and its text in ``line``; both are null for all others.
    Headers are line 1 of each file, or the rows of ``header_lines`` (keys and
    ``line``) when a cheaper source of them exists.
    """
    keys = list(keys)
    if header_lines is None:
        header_lines = lines.where(F.col("line_no") == 1)
    headers = header_lines.select(*keys, _names(F.col("line")).alias("_names"))
    headers = headers.select(
        *keys, F.size("_names").alias("_n"),
        *[F.array_position("_names", F.lit(name)).cast("int").alias("_p_" + name)
          for name, _ in columns])
    # Fields are unquoted once per line; empty fields become null.
    data = lines.where(F.col("line_no") > 1).select(
        *keys, "line_no", "line",
        F.transform(csv_fields(F.col("line")), lambda x: F.nullif(csv_value(x), F.lit(""))).alias("_f"))
    joined = data.join(checked_broadcast(headers), keys)
    fits = F.size("_f") == F.col("_n")
    values = []
    for name, dtype in columns:
        pos = F.col("_p_" + name)
        text = F.when(fits & (pos > 0), F.element_at(F.col("_f"), pos))
        values.append(_convert(text, dtype).alias(name))
    return joined.where(fits.isNotNull()).select(
        *keys, F.col("line_no").cast("bigint").alias("line_no"), *values,
        F.when(~fits, F.col("line")).alias("line"), F.when(~fits, F.lit("field_count")).alias("reason"))


def split_rejects(parsed: DataFrame, keys: Sequence[str] = ("file_path",)) -> tuple[DataFrame, DataFrame]:
    """The records and the rejected lines of :func:`parsed_lines`."""
    return (parsed.where("reason IS NULL").drop("line", "reason"),
            parsed.where("reason IS NOT NULL").select(*keys, "line_no", "line", "reason"))


def parsed_monthly_csv(lines: DataFrame) -> DataFrame:
    """Every data line of the ``.csv`` files among ``lines`` (file_path, line_no,
    line), parsed.  Other files (a readme) and header-only files give no rows."""
    return parsed_lines(lines.where(is_data_file(F.col("file_path"))), ["file_path"])


def read_monthly_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed flight records of the ``.csv`` files among ``lines``, and the rejected lines."""
    return split_rejects(parsed_monthly_csv(lines))


def audit_field_counts(lines: DataFrame) -> DataFrame:
    """Per file and distinct data-line field count: the header's field count and
    the number of data lines with that count.  Files without data lines give
    one row with a null count and 0 lines."""
    counted = lines.select("file_path", "line_no", F.size(csv_fields(F.col("line"))).alias("n"))
    headers = counted.where(F.col("line_no") == 1).select(
        "file_path", F.col("n").cast("int").alias("header_fields"))
    body = (counted.where(F.col("line_no") > 1)
            .groupBy("file_path", F.col("n").cast("int").alias("fields"))
            .agg(F.count(F.lit(1)).alias("lines")))
    return (headers.join(body, "file_path", "left")
            .select("file_path", "header_fields", "fields",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def audit_columns(lines: DataFrame, kept: Sequence[str] = tuple(KEPT_RAW_NAMES)) -> DataFrame:
    """Per ``.csv`` file and header position: the column name as written, the
    first data line's value there, and whether the cleaning keeps the column."""
    csv = lines.where(is_data_file(F.col("file_path")))
    headers = csv.where(F.col("line_no") == 1).select("file_path", _names(F.col("line")).alias("_names"))
    first = (csv.where(F.col("line_no") > 1).groupBy("file_path")
             .agg(F.min_by("line", "line_no").alias("_sample")))
    cols = headers.join(first, "file_path", "left").select(
        "file_path", F.posexplode("_names").alias("_i", "column_name"),
        csv_fields(F.col("_sample")).alias("_s"))
    position = (F.col("_i") + 1).cast("int")
    sample = F.when(F.col("_s").isNotNull() & (position <= F.size("_s")),
                    csv_value(F.element_at("_s", position)))
    return cols.select("file_path", position.alias("position"), "column_name",
                       sample.alias("sample_value"),
                       F.col("column_name").isin(list(kept)).alias("kept"))
