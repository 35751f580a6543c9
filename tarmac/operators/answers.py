"""All delay answers from one pass over the flights.

Flights are first summed per route, carrier and weekday.  Every ranking follows
from these few sums, so the flights are read and shuffled once for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CARRIERS, WEEKDAYS, ROUTES = "carriers", "weekdays", "routes"
ORIGIN_CARRIERS, ORIGIN_DESTINATIONS, AIRPORTS = "origin_carriers", "origin_destinations", "airports"

TOTAL_KEYS = ["Origin", "Dest", "UniqueCarrier", "DayOfWeek"]


def flight_totals(flights: DataFrame, *more: Column) -> DataFrame:
    """Number of flights and sums of their delays per route, carrier and weekday, and any aggregates in ``more``."""
    return flights.groupBy(*TOTAL_KEYS).agg(F.count(F.lit(1)).alias("flights"), F.sum("ArrDelay").alias("arrival"), F.sum("DepDelay").alias("departure"), *more)


def delay_answers(totals: DataFrame) -> DataFrame:
    """Every answer's entries with their value: (answer, origin, entry, value).

    The value is the mean arrival delay of carriers, weekdays and routes, the mean
    departure delay of an origin's carriers and destinations, and the movements of
    airports.  ``origin`` is empty where an answer covers all of them.
    """
    def share(answer: str, origin: Column, entry: str, total: str) -> Column:
        return F.struct(F.lit(answer).alias("answer"), origin.alias("origin"), F.col(entry).cast("string").alias("entry"), F.col(total).cast("double").alias("total"), "flights")

    nowhere, origin = F.lit(""), F.col("Origin")
    shares = F.array(share(CARRIERS, nowhere, "UniqueCarrier", "arrival"), share(WEEKDAYS, nowhere, "DayOfWeek", "arrival"), share(ROUTES, origin, "Dest", "arrival"),
                     share(ORIGIN_CARRIERS, origin, "UniqueCarrier", "departure"), share(ORIGIN_DESTINATIONS, origin, "Dest", "departure"),
                     share(AIRPORTS, nowhere, "Origin", "flights"), share(AIRPORTS, nowhere, "Dest", "flights"))
    value = F.when(F.col("answer") == AIRPORTS, F.sum("total")).otherwise(F.sum("total") / F.sum("flights"))
    return totals.select(F.inline(shares)).groupBy("answer", "origin", "entry").agg(value.alias("value"))


def ranked_answers(answers: DataFrame, k: int = 10) -> DataFrame:
    """Add each entry's ``rank`` in its answer and origin; equal values share one.

    Low delays are best, and many movements.  An origin's carriers and destinations
    end at rank ``k``; the other answers keep every entry.
    """
    order = F.when(F.col("answer") == AIRPORTS, -F.col("value")).otherwise(F.col("value"))
    ranked = answers.withColumn("rank", F.rank().over(Window.partitionBy("answer", "origin").orderBy(order)))
    return ranked.where((F.col("rank") <= k) | ~F.col("answer").isin(ORIGIN_CARRIERS, ORIGIN_DESTINATIONS))


def delay_boards(answers: DataFrame, k: int = 10) -> DataFrame:
    """The delay answers as numbered boards: (board, origin, position, entry, avg_delay).

    Entries stand in order of their mean delay, then of their name.  The boards of
    carriers and destinations end after ``k`` entries.
    """
    position = F.row_number().over(Window.partitionBy("answer", "origin").orderBy("value", "entry"))
    boards = answers.where(F.col("answer") != AIRPORTS).withColumn("position", position)
    return (boards.where((F.col("position") <= k) | F.col("answer").isin(WEEKDAYS, ROUTES))
            .select(F.col("answer").alias("board"), "origin", "position", "entry", F.col("value").alias("avg_delay")))
