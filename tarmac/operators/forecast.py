"""Forecast of a flight's arrival delay at its departure.

A flight makes up or loses some minutes on its way.  The model holds the mean of
that per route and the mean of all flights.  A route's mean counts in proportion to
its flights, so one with few of them, or none, gets nearly that of all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A route's own mean weighs as much as that of all flights once it has this many.
PRIOR_FLIGHTS = 50.0
ROUTE = ["Origin", "Dest"]


def learned_model(flights: DataFrame) -> DataFrame:
    """Flights and mean minutes lost on the way per route; the row without route is that of all flights."""
    lost = flights.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("flights"), F.sum(F.col("ArrDelay") - F.col("DepDelay")).alias("_lost"))
    return (lost.rollup(F.struct(*ROUTE).alias("_route")).agg(F.sum("flights").alias("flights"), (F.sum("_lost") / F.sum("flights")).alias("lost"))
            .where("flights > 0").select("_route.*", "flights", "lost"))


def forecast_arrivals(flights: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``forecast`` and ``plain`` (the same by the mean of all flights alone), in minutes.

    No rows if the model was learned from no flights.
    """
    every = model.where("Origin IS NULL").select(F.col("lost")).scalar()
    routes = model.where("Origin IS NOT NULL").select(*ROUTE, "flights", "lost")
    own = F.coalesce("flights", F.lit(0)) / (F.coalesce("flights", F.lit(0)) + PRIOR_FLIGHTS)
    lost = every + own * (F.coalesce("lost", every) - every)
    return (flights.join(routes, ROUTE, "left").withColumns({"forecast": F.col("DepDelay") + lost, "plain": F.col("DepDelay") + every})
            .where(F.col("forecast").isNotNull()).drop("flights", "lost"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Root mean square of the errors of both forecasts, as one row."""
    def error(name: str):
        return F.sqrt(F.avg(F.pow(F.col(name) - F.col("ArrDelay"), F.lit(2.0)))).alias(f"{name}_error")

    return forecasts.agg(F.count(F.lit(1)).alias("flights"), error("forecast"), error("plain"))
