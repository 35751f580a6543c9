"""Cleaning raw on-time records into flight tables.

A raw record becomes a flight when it was neither cancelled nor diverted and
every kept column has a value.  Both rules are row-local, so cleaning is a
single narrow stage: Spark pushes the flag tests into the Parquet scan and
reads only the kept columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions import as_double, typed
from tarmac.schema import CORE_COLUMNS, CORE_NAMES, EXTENDED_COLUMNS, EXTENDED_NAMES, FLAG_COLUMNS


def _typed_columns(df: DataFrame, columns: list[tuple[str, T.DataType]]) -> list[Column]:
    source = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name, target in columns:
        if name in source:
            out.append(typed(F.col(name), source[name], target).alias(name))
        else:
            out.append(F.lit(None).cast(target).alias(name))
    return out


def _flag(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    return F.col(name) if isinstance(dtype, T.DoubleType) else as_double(F.col(name))


def completed(df: DataFrame) -> Column:
    """True for flights that were neither cancelled nor diverted.  A null flag
    gives null, which ``where`` and ``count_if`` treat as not completed; keeping
    it a plain comparison lets Spark push it into the Parquet scan."""
    return (_flag(df, "Cancelled") == 0) & (_flag(df, "Diverted") == 0)


def all_present(names: list[str]) -> Column:
    cond = F.lit(True)
    for name in names:
        cond = cond & F.col(name).isNotNull()
    return cond


def keep_columns(df: DataFrame, profile: list[str]) -> DataFrame:
    """Keep the columns named in ``profile`` in the order of ``df``; names the
    input lacks are ignored."""
    wanted = set(profile)
    return df.select(*[c for c in df.columns if c in wanted])


def completed_flights(df: DataFrame) -> DataFrame:
    """Rows neither cancelled nor diverted, without the two flags."""
    return df.where(completed(df)).drop(*[c for c in FLAG_COLUMNS if c in df.columns])


def combine_months(*cleaned: DataFrame) -> DataFrame:
    """Bag union of separately cleaned inputs, matched by column name; columns
    one input lacks are null there.  Repeated rows all stay."""
    out = cleaned[0]
    for df in cleaned[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def type_flights(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project the twelve core columns, converted to their types, after ``keep``."""
    return df.select(*[F.col(k) for k in keep], *_typed_columns(df, CORE_COLUMNS))


def clean_flights(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Completed flights with all twelve core columns present, typed.

    ``keep`` names extra leading columns to carry through (such as the source
    file).  Repeated rows stay as often as they occur.
    """
    typed_df = raw.where(completed(raw)).select(
        *[F.col(k) for k in keep], *_typed_columns(raw, CORE_COLUMNS)
    )
    return typed_df.where(all_present(CORE_NAMES))


def clean_flights_extended(raw: DataFrame) -> DataFrame:
    """Completed flights in the 17-column extended profile (no FlightNum)."""
    typed_df = raw.where(completed(raw)).select(*_typed_columns(raw, EXTENDED_COLUMNS))
    return typed_df.where(all_present(EXTENDED_NAMES))


def _usable(raw: DataFrame) -> Column:
    """True for raw rows that ``clean_flights`` keeps."""
    source = {f.name: f.dataType for f in raw.schema.fields}
    usable = completed(raw)
    for name, target in CORE_COLUMNS:
        usable = usable & typed(F.col(name), source[name], target).isNotNull()
    return usable


def monthly_carrier_report(raw: DataFrame) -> DataFrame:
    """Per carrier and month of flight: flights scheduled, cancelled, diverted and clean,
    the clean ones' mean arrival delay, and its change from the month before.

    Rows without a valid date are left out.  The change is null unless both months
    have a mean.  The window runs on one row per carrier and month.
    """
    source = {f.name: f.dataType for f in raw.schema.fields}
    clean = _usable(raw)
    month = F.trunc(typed(F.col("FlightDate"), source["FlightDate"], T.DateType()), "month")
    delay = typed(F.col("ArrDelay"), source["ArrDelay"], T.DoubleType())
    months = raw.where(month.isNotNull()).groupBy("UniqueCarrier", month.alias("month")).agg(
        F.count(F.lit(1)).alias("scheduled"),
        F.count_if(_flag(raw, "Cancelled") == 1).alias("cancelled"),
        F.count_if(_flag(raw, "Diverted") == 1).alias("diverted"),
        F.count_if(clean).alias("clean"),
        F.avg(F.when(clean, delay)).alias("avg_arr_delay"),
    )
    by_month = Window.partitionBy("UniqueCarrier").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    return months.withColumn("change", F.when(follows, F.col("avg_arr_delay") - F.lag("avg_arr_delay").over(by_month)))


def cleaning_funnel(raw: DataFrame, *by: str) -> DataFrame:
    """Per source file, named by the columns ``by`` (``SourceFile`` if none): rows read, rows completed, rows left after the null test.

    One aggregation with conditional counts, so the raw table is read once and
    the shuffle carries one partial row per file and task.
    """
    return raw.groupBy(*(by or ["SourceFile"])).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(completed(raw)).alias("rows_completed"),
        F.count_if(_usable(raw)).alias("rows_clean"),
    )
