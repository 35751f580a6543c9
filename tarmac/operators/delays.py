"""Mean delays and rankings of carriers, weekdays, origins and routes.

Means are signed and per flight: an early flight lowers its group's mean.
Every grouping is a single hash aggregation with map-side partial aggregation,
so a hub airport holding a large share of all flights costs one partial row
per task, not a skewed shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import checked_broadcast
from tarmac.operators.ordering import top_k_positioned, with_position

# Longer route lists are matched with a broadcast semi join instead of a predicate.
ROUTE_PREDICATE_LIMIT = 64


def mean_delay(flights: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Mean of ``measure`` per ``keys``, named ``AvgArrDelay`` or ``AvgDepDelay``."""
    name = "Avg" + measure
    return flights.groupBy(*keys).agg(F.avg(measure).alias(name))


def carrier_delay(flights: DataFrame) -> DataFrame:
    return mean_delay(flights, ["UniqueCarrier"], "ArrDelay")


def best_carriers(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` carriers with the lowest mean arrival delay, ties by code."""
    means = carrier_delay(flights)
    return top_k_positioned(means, k, F.col("AvgArrDelay").asc(), F.col("UniqueCarrier").asc())


def worst_carriers(flights: DataFrame) -> DataFrame:
    """Every carrier, highest mean arrival delay first, ties by code."""
    means = carrier_delay(flights)
    return with_position(means, F.col("AvgArrDelay").desc(), F.col("UniqueCarrier").asc())


def weekday_ranking(flights: DataFrame) -> DataFrame:
    """Weekdays (as stored) by mean arrival delay, best first, ties by day."""
    means = mean_delay(flights, ["DayOfWeek"], "ArrDelay")
    return with_position(means, F.col("AvgArrDelay").asc(), F.col("DayOfWeek").asc())


def origin_carrier_delay(flights: DataFrame) -> DataFrame:
    return mean_delay(flights, ["Origin", "UniqueCarrier"], "DepDelay")


def route_departure_delay(flights: DataFrame) -> DataFrame:
    return mean_delay(flights, ["Origin", "Dest"], "DepDelay")


def route_arrival_delay(flights: DataFrame) -> DataFrame:
    return mean_delay(flights, ["Origin", "Dest"], "ArrDelay")


def for_origins(df: DataFrame, origins: Iterable[str]) -> DataFrame:
    """Rows whose ``Origin`` is listed (exact codes)."""
    return df.where(F.col("Origin").isin(list(origins)))


def rank_within_origin(means: DataFrame, entity: str, measure: str, k: int = 10,
                       ties: bool = True) -> DataFrame:
    """Keep each origin's best ``k`` entries by ascending ``measure``.

    With ``ties`` equal means share a rank (1 + number of strictly lower means)
    and more than ``k`` rows can remain; otherwise at most ``k`` rows remain,
    ties broken by the entity code.  Spark plans the filter on the rank as a
    partial and final window group limit.
    """
    w = Window.partitionBy("Origin").orderBy(F.col(measure).asc(), F.col(entity).asc())
    if ties:
        rank = F.rank().over(Window.partitionBy("Origin").orderBy(F.col(measure).asc()))
    else:
        rank = F.row_number().over(w)
    return (means.select("Origin", entity, measure, rank.cast("int").alias("rank"))
            .where(F.col("rank") <= k))


def top_carriers_by_origin(flights: DataFrame, k: int = 10, ties: bool = True) -> DataFrame:
    return rank_within_origin(origin_carrier_delay(flights), "UniqueCarrier", "AvgDepDelay", k, ties)


def top_destinations_by_origin(flights: DataFrame, k: int = 10, ties: bool = True) -> DataFrame:
    return rank_within_origin(route_departure_delay(flights), "Dest", "AvgDepDelay", k, ties)


def top_carriers_listed_origins(flights: DataFrame, origins: Iterable[str], k: int = 10) -> DataFrame:
    """The per-origin best ``k`` for listed origins.  Ranks depend only on the
    origin's own carriers, so the origin filter is applied to the flights and
    reaches the scan."""
    return top_carriers_by_origin(for_origins(flights, origins), k)


def top_destinations_listed_origins(flights: DataFrame, origins: Iterable[str], k: int = 10) -> DataFrame:
    return top_destinations_by_origin(for_origins(flights, origins), k)


def for_routes(spark: SparkSession, df: DataFrame, routes: Iterable[tuple[str, str]]) -> DataFrame:
    """Rows whose directed route (``Origin``, ``Dest``) is listed.

    Short lists become a disjunction of column equalities, which Parquet
    filters can use; long lists become a semi join with the list, broadcast
    if it is short enough.
    """
    pairs = sorted(set((o, d) for o, d in routes))
    if not pairs:
        return df.where(F.lit(False))
    if len(pairs) <= ROUTE_PREDICATE_LIMIT:
        cond = None
        for o, d in pairs:
            term = (F.col("Origin") == o) & (F.col("Dest") == d)
            cond = term if cond is None else cond | term
        return df.where(cond)
    listed = spark.createDataFrame(pairs, "Origin string, Dest string")
    return df.join(checked_broadcast(listed), ["Origin", "Dest"], "left_semi")


def selected_routes(spark: SparkSession, flights: DataFrame,
                    routes: Iterable[tuple[str, str]]) -> DataFrame:
    """Mean arrival delay of the listed routes that were flown."""
    return route_arrival_delay(for_routes(spark, flights, routes))


def route_count(flights: DataFrame) -> DataFrame:
    """Number of distinct directed routes, as one row."""
    return (flights.select("Origin", "Dest").distinct()
            .groupBy().agg(F.count(F.lit(1)).alias("routes")))


def approx_route_count(flights: DataFrame, rsd: float = 0.008) -> DataFrame:
    """HyperLogLog++ estimate of the number of directed routes.

    Each task keeps a fixed-size register array (2^15 registers at the default
    ``rsd``, a relative standard error of about 0.6%) and arrays are merged by
    taking register maxima, so the estimate is the same whatever the row
    order, partitioning or number of repeats.
    """
    return flights.groupBy().agg(
        F.approx_count_distinct(F.struct("Origin", "Dest"), rsd).cast("bigint").alias("routes"))


def approx_arrival_delay_quantiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile arrival delay per carrier.

    ``percentile_approx`` keeps a bounded summary per carrier and task; its rank
    error is at most n / ``accuracy`` and every answer is a value of the data.
    """
    q = F.percentile_approx("ArrDelay", [0.5, 0.9, 0.99], accuracy)
    return (flights.groupBy("UniqueCarrier").agg(q.alias("q"))
            .select("UniqueCarrier",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def late_aircraft_delay(flights: DataFrame) -> DataFrame:
    """Per airport and carrier, how much departure delay the aircraft brought along.

    ``flights`` also have ``TailNum``; null, empty or beginning with '-', it names no
    aircraft.  A flight's inbound flight is the last one of the day, by scheduled
    departure, that took the aircraft to the airport.  Returns flights, turns (those with an
    inbound flight), late_minutes (all departure delay) and inherited_minutes (the part
    of it that the inbound flight's late arrival explains).

    Each flight is shuffled once, to the other flights of its aircraft and day.  Only there
    is it split into a departure and an arrival, which meet in a window for each airport.
    Flights without an aircraft are spread over groups of their own.
    """
    named = F.coalesce(~F.col("TailNum").startswith("-") & (F.col("TailNum") != ""), F.lit(False))
    aircraft = F.when(named, F.col("TailNum"))
    alone = F.when(~named, F.monotonically_increasing_id())
    # A given number, so that Spark merges no partitions by their size before the split, which doubles their rows.
    parts = int(flights.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    days = (flights.select("FlightDate", "UniqueCarrier", "CRSDepTime", "Origin", "Dest", "DepDelay", "ArrDelay", aircraft.alias("aircraft"), alone.alias("alone"))
            .repartition(parts, "aircraft", "alone", "FlightDate"))
    left = F.struct(F.col("Origin").alias("airport"), F.lit(None).cast("double").alias("arrived"), F.col("DepDelay").alias("left"))
    came = F.struct(F.col("Dest").alias("airport"), F.col("ArrDelay").alias("arrived"), F.lit(None).cast("double").alias("left"))
    events = days.select("FlightDate", "UniqueCarrier", "CRSDepTime", "aircraft", "alone",
                         F.inline(F.array(left, F.when(F.col("aircraft").isNotNull(), came)))).where(F.coalesce("left", "arrived").isNotNull())
    earlier = Window.partitionBy("aircraft", "alone", "FlightDate", "airport").orderBy("CRSDepTime").rangeBetween(Window.unboundedPreceding, -1)
    inbound = F.max(F.when(F.col("arrived").isNotNull(), F.struct("CRSDepTime", "arrived"))).over(earlier)
    none = F.lit(0.0)
    return (events.withColumn("inbound", inbound["arrived"]).where(F.col("left").isNotNull())
            .groupBy(F.col("airport").alias("Origin"), "UniqueCarrier").agg(
                F.count(F.lit(1)).alias("flights"), F.count("inbound").alias("turns"), F.sum(F.greatest("left", none)).alias("late_minutes"),
                F.coalesce(F.sum(F.when(F.col("inbound").isNotNull(), F.greatest(F.least("inbound", "left"), none))), none).alias("inherited_minutes")))
