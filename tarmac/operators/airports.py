"""Airport movements and popularity.

Each flight is one departure from its origin and one arrival at its
destination.  Both directions are produced from a single scan by exploding a
two-element array per flight, then counted with one partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.ordering import with_position


def _moves(flights: DataFrame) -> DataFrame:
    both = F.array(
        F.struct(F.col("Origin").alias("Airport"), F.lit("departures").alias("direction")),
        F.struct(F.col("Dest").alias("Airport"), F.lit("arrivals").alias("direction")),
    )
    return flights.select(F.inline(both))


def airport_movements(flights: DataFrame) -> DataFrame:
    """Departures and arrivals per airport, one row per airport and direction."""
    return _moves(flights).groupBy("Airport", "direction").agg(F.count(F.lit(1)).alias("flights"))


def airport_popularity(flights: DataFrame) -> DataFrame:
    """Departures plus arrivals per airport; airports seen on one side are kept."""
    airports = flights.select(F.explode(F.array("Origin", "Dest")).alias("Airport"))
    return airports.groupBy("Airport").agg(F.count(F.lit(1)).alias("Movements"))


def popularity_ranking(popularity: DataFrame, descending: bool = True) -> DataFrame:
    """Airports ordered by movements, either way, ties by code."""
    m = F.col("Movements").desc() if descending else F.col("Movements").asc()
    return with_position(popularity.select("Airport", "Movements"), m, F.col("Airport").asc())


def popular_airports(popularity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest airports.  Counting per airport is a partial hash
    aggregation whose memory is bounded by spilling, and the top ``k`` is a
    bounded per-task selection, so the listed movements are exact."""
    return (popularity.orderBy(F.col("Movements").desc(), F.col("Airport").asc())
            .limit(k).select("Airport", "Movements"))
