"""Monthly deliveries of raw records, and what each one changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# File names such as On_Time_2008_1.csv.
_FILE = r"\AOn_Time_(\d{4})_([1-9]|1[0-2])\.csv\z"


def delivery_month(file: Column) -> Column:
    """The first day of the month that a file delivers; null if its name is that of no delivery."""
    return F.when(file.rlike(_FILE), F.make_date(F.regexp_extract(file, _FILE, 1).cast("int"), F.regexp_extract(file, _FILE, 2).cast("int"), F.lit(1)))


def fingerprints(raw: DataFrame) -> DataFrame:
    """Number of rows and a hash of each ``delivery``, whatever the order of its rows."""
    content = F.sum(F.xxhash64(*[F.col(c) for c in raw.columns]).cast("decimal(38,0)"))
    return raw.groupBy("delivery").agg(F.count(F.lit(1)).alias("rows"), content.alias("content"))


def delivery_report(flights: DataFrame) -> DataFrame:
    """Per delivery and month of flight: flights added, the month's flights and mean arrival delay after it, and the mean's change.

    ``flights`` have ``delivery`` and ``flight_month``.  Deliveries count in order of
    their month.  The window runs on one row per delivery and month.
    """
    parts = flights.groupBy("delivery", "flight_month").agg(F.count(F.lit(1)).alias("added"), F.sum("ArrDelay").alias("_delay"))
    month = Window.partitionBy("flight_month").orderBy("delivery")
    so_far = month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    means = parts.withColumn("total", F.sum("added").over(so_far)).withColumn("avg_arr_delay", F.sum("_delay").over(so_far) / F.col("total"))
    return means.select("delivery", "flight_month", "added", "total", "avg_arr_delay", (F.col("avg_arr_delay") - F.lag("avg_arr_delay").over(month)).alias("change"))
