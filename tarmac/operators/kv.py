"""Items of the key-value store built from delay results.

Three tables are kept: ``weekday_delay`` (weekday -> mean arrival delay),
``route_delay`` (``ORG-DST`` -> mean arrival delay) and
``origin_carrier_delay`` (``ORG-CR`` -> mean departure delay).  Items are
plain rows, so the same DataFrame feeds the file-backed store and DynamoDB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import as_double
from tarmac.operators.answers import ROUTES, WEEKDAYS

WEEKDAY_TABLE = "weekday_delay"
ROUTE_TABLE = "route_delay"
ORIGIN_CARRIER_TABLE = "origin_carrier_delay"


def _items(table: str, key: Column, key_type: str, value: Column, value_type: str,
           df: DataFrame, at: Column | None = None) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), key.alias("item_key"),
                     F.lit(key_type).alias("key_type"), value.cast("string").alias("item_value"),
                     F.lit(value_type).alias("value_type"),
                     (at if at is not None else F.current_timestamp()).alias("updated_at"))


def weekday_items(weekday_means: DataFrame) -> DataFrame:
    """Weekday (number) -> mean arrival delay (text)."""
    return _items(WEEKDAY_TABLE, F.col("DayOfWeek").cast("string"), "N",
                  F.col("AvgArrDelay"), "S", weekday_means)


def route_items(route_means: DataFrame) -> DataFrame:
    """``Origin-Dest`` (text) -> mean arrival delay (number), for every route."""
    return _items(ROUTE_TABLE, F.concat_ws("-", "Origin", "Dest"), "S",
                  F.col("AvgArrDelay"), "N", route_means)


def origin_carrier_items(ranked: DataFrame) -> DataFrame:
    """``Origin-Carrier`` (text) -> mean departure delay (number)."""
    return _items(ORIGIN_CARRIER_TABLE, F.concat_ws("-", "Origin", "UniqueCarrier"), "S",
                  F.col("AvgDepDelay"), "N", ranked)


def table_after(store_items: DataFrame, table: str, written_keys: DataFrame) -> DataFrame:
    """A store table as (item_key, avg_delay, written)."""
    written = written_keys.select("item_key", F.lit(True).alias("_w")).distinct()
    rows = store_items.where(F.col("table_name") == table).join(written, "item_key", "left")
    return rows.select("item_key", F.col("item_value").try_cast("double").alias("avg_delay"),
                       F.coalesce("_w", F.lit(False)).alias("written"))


def delay_items(answers: DataFrame) -> DataFrame:
    """The items of the weekday and route tables, from the delay answers."""
    weekdays = answers.where(F.col("answer") == WEEKDAYS)
    routes = answers.where(F.col("answer") == ROUTES)
    return _items(WEEKDAY_TABLE, F.col("entry"), "N", F.col("value"), "S", weekdays).unionByName(
        _items(ROUTE_TABLE, F.concat_ws("-", "origin", "entry"), "S", F.col("value"), "N", routes))


def compared_items(stored: DataFrame, items: DataFrame) -> DataFrame:
    """What each key needs so that the store holds ``items``: their columns, old_value, new_value and ``action``.

    A key is new (``insert``), already has its value (``keep``), has another or none
    that is a number (``update``), or has no result (``orphan``).  Keys match exactly.
    Of several stored items with one key the latest counts.
    """
    keys = ["table_name", "item_key"]
    held = stored.groupBy(*keys).agg(F.max(F.struct("updated_at", "item_value")).alias("_held"))
    both = held.join(items, keys, "full")
    both = both.withColumns({"old_value": as_double(F.col("_held.item_value")), "new_value": F.col("item_value").cast("double")})
    action = (F.when(F.col("item_value").isNull(), "orphan").when(F.col("_held").isNull(), "insert")
              .when(F.col("old_value") == F.col("new_value"), "keep").otherwise("update"))
    return both.withColumn("action", action).drop("_held")
