"""Two-leg trips X -> Y -> Z: a morning leg, then an afternoon leg two days later.

A leg is a flight in the trip year.  Morning legs depart strictly before noon
and afternoon legs strictly after it; a flight at exactly 12:00 is in neither.
Within each half and each (route, date) only the least-delayed flights are
kept, ties included.  Legs are chosen independently, so pairing the best of
each gives the lowest total delay.

Selecting best legs before joining keeps the join small, and the join uses
both the connecting airport and the date two days on as equality keys, so
Spark partitions it on (airport, date) instead of comparing every pair of
dates at a hub.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import departure_text, flight_label

NOON = 1200
MIDNIGHT = 2400
GAP_DAYS = 2
FIRST, SECOND = "first", "second"

ITINERARY_COLUMNS = [
    "l_Origin", "l_Dest", "l_Flight", "l_CRSDep", "l_ArrDelay",
    "r_Origin", "r_Dest", "r_Flight", "r_CRSDep", "r_ArrDelay", "TotDelay",
]


def in_year(df: DataFrame, year: int = 2008) -> DataFrame:
    """Flights dated in ``year``; a date range, so it prunes partitions and
    row groups."""
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    end = F.make_date(F.lit(year), F.lit(12), F.lit(31))
    return df.where(F.col("FlightDate").between(start, end))


def recorded_in_year(raw: DataFrame, year: int = 2008) -> DataFrame:
    """Raw records whose ``yyyy-MM-dd`` text date lies in ``year``; the range reaches the scan."""
    return raw.where(F.col("FlightDate").between(f"{year}-01-01", f"{year}-12-31"))


def half_of_day(clock: Column, cutoff: int = NOON) -> Column:
    return F.when(clock < cutoff, F.lit(FIRST)).when(clock > cutoff, F.lit(SECOND))


def departing(flights: DataFrame, side: str, cutoff: int = NOON) -> DataFrame:
    """Flights scheduled strictly before (``side='first'``) or strictly after
    (``side='second'``) the cut-off clock; the cut-off itself is in neither."""
    clock = F.col("CRSDepTime")
    return flights.where(clock < cutoff if side == FIRST else clock > cutoff)


def to_legs(flights: DataFrame, year: int = 2008, cutoff: int = NOON) -> DataFrame:
    """Candidate legs: half, route, date, flight label, scheduled clock, delay."""
    return (in_year(flights, year)
            .where(F.col("ArrDelay").isNotNull() & (F.col("CRSDepTime") != cutoff))
            .select(half_of_day(F.col("CRSDepTime"), cutoff).alias("half"),
                    "Origin", "Dest", "FlightDate",
                    flight_label(F.col("UniqueCarrier"), F.col("FlightNum")).alias("Flight"),
                    "CRSDepTime", "ArrDelay"))


def best_of(legs: DataFrame) -> DataFrame:
    """Keep every leg whose delay equals the minimum of its (half, route, date).

    Only legs of rank one are wanted, so Spark drops the others of each group
    before the shuffle.  The window has one struct as its key, so a later filter
    on ``half`` stays above it and both sides of a trip join share one shuffle.
    """
    group = Window.partitionBy(F.struct("half", "Origin", "Dest", "FlightDate"))
    return (legs.withColumn("_rank", F.rank().over(group.orderBy("ArrDelay")))
            .where(F.col("_rank") == 1).drop("_rank"))


def best_legs(flights: DataFrame, year: int = 2008, cutoff: int = NOON) -> DataFrame:
    """Per half, route and date, the flights with the lowest arrival delay.
    Flights at 2400 stay here; they are dropped only before pairing."""
    return best_of(to_legs(flights, year, cutoff))


def min_leg_delay(flights: DataFrame, year: int = 2008, cutoff: int = NOON) -> DataFrame:
    """Lowest arrival delay per half, route and date."""
    return (to_legs(flights, year, cutoff)
            .groupBy("half", "Origin", "Dest", "FlightDate")
            .agg(F.min("ArrDelay").alias("MinArrDelay")))


def _side(legs: DataFrame, half: str, prefix: str) -> DataFrame:
    side = legs.where((F.col("half") == half) & (F.col("CRSDepTime") != MIDNIGHT))
    return side.select(
        F.col("Origin").alias(prefix + "Origin"),
        F.col("Dest").alias(prefix + "Dest"),
        F.col("Flight").alias(prefix + "Flight"),
        departure_text(F.col("FlightDate"), F.col("CRSDepTime")).alias(prefix + "CRSDep"),
        F.col("ArrDelay").alias(prefix + "ArrDelay"),
        F.col("FlightDate").alias(prefix + "Date"),
    )


def connect_legs(best: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Pair morning best legs with afternoon best legs leaving their arrival
    airport ``gap_days`` calendar days later.  Keeps ``l_Date`` for look-ups."""
    left = _side(best, FIRST, "l_")
    right = _side(best, SECOND, "r_")
    left = left.withColumn("_conn_date", F.date_add(F.col("l_Date"), gap_days))
    trips = left.join(
        right,
        (F.col("l_Dest") == F.col("r_Origin")) & (F.col("_conn_date") == F.col("r_Date")),
        "inner",
    )
    return trips.select(*ITINERARY_COLUMNS[:-1],
                        (F.col("l_ArrDelay") + F.col("r_ArrDelay")).alias("TotDelay"),
                        "l_Date")


def itineraries_from_best(best: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    return connect_legs(best, gap_days).select(*ITINERARY_COLUMNS)


def itineraries(flights: DataFrame, year: int = 2008, gap_days: int = GAP_DAYS) -> DataFrame:
    """All best two-leg trips of the year; tied or repeated legs multiply."""
    return itineraries_from_best(best_legs(flights, year), gap_days)


def find_trips(flights: DataFrame, requests: DataFrame, year: int = 2008,
               gap_days: int = GAP_DAYS) -> DataFrame:
    """Trips matching requests by origin, connection, destination and first date.

    Only legs of the requested routes and dates are compared and paired.  All
    legs of such a route and date are there, so the best ones stay the same.
    """
    asked = requests.select("origin", "via", "dest", "first_date")
    wanted = asked.select(F.col("origin").alias("Origin"), F.col("via").alias("Dest"), F.col("first_date").alias("FlightDate")).union(
        asked.select("via", "dest", F.date_add("first_date", gap_days)))
    legs = to_legs(flights, year).join(wanted.distinct(), ["Origin", "Dest", "FlightDate"], "left_semi")
    return find_trips_from_best(best_of(legs), requests, gap_days)


def find_trips_from_best(best: DataFrame, requests: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """:func:`find_trips` over already selected best legs."""
    left = _side(best, FIRST, "l_")
    right = _side(best, SECOND, "r_")
    asked = requests.select("request_id", "origin", "via", "dest", "first_date")
    first = left.join(
        asked,
        (F.col("l_Origin") == F.col("origin")) & (F.col("l_Dest") == F.col("via"))
        & (F.col("l_Date") == F.col("first_date")),
    ).withColumn("_conn_date", F.date_add(F.col("l_Date"), gap_days))
    trips = first.join(
        right,
        (F.col("l_Dest") == F.col("r_Origin")) & (F.col("_conn_date") == F.col("r_Date"))
        & (F.col("dest") == F.col("r_Dest")),
    )
    return trips.select("request_id", *ITINERARY_COLUMNS[:-1],
                        (F.col("l_ArrDelay") + F.col("r_ArrDelay")).alias("TotDelay"))


def find_by_flights(flights: DataFrame, requests: DataFrame, year: int = 2008,
                    gap_days: int = GAP_DAYS) -> DataFrame:
    """Trips matching requests by first flight and its scheduled departure text,
    and by second flight when one is given.  Only legs of the requested dates
    are compared and paired."""
    first = F.try_to_date(F.substring("first_dep", 7, 10), "dd/MM/yyyy")
    wanted = requests.select(F.explode(F.array(first, F.date_add(first, gap_days))).alias("FlightDate")).distinct()
    legs = to_legs(flights, year).join(wanted, "FlightDate", "left_semi")
    return find_by_flights_from_best(best_of(legs), requests, gap_days)


def find_by_flights_from_best(best: DataFrame, requests: DataFrame,
                              gap_days: int = GAP_DAYS) -> DataFrame:
    """:func:`find_by_flights` over already selected best legs."""
    left = _side(best, FIRST, "l_")
    right = _side(best, SECOND, "r_")
    asked = (requests.where(F.col("first_flight").isNotNull())
             .select("request_id", "first_flight", "first_dep", "second_flight"))
    first = left.join(
        asked,
        (F.col("l_Flight") == F.col("first_flight")) & (F.col("l_CRSDep") == F.col("first_dep")),
    ).withColumn("_conn_date", F.date_add(F.col("l_Date"), gap_days))
    trips = first.join(
        right,
        (F.col("l_Dest") == F.col("r_Origin")) & (F.col("_conn_date") == F.col("r_Date")),
    ).where(F.col("second_flight").isNull() | (F.col("r_Flight") == F.col("second_flight")))
    return trips.select("request_id", *ITINERARY_COLUMNS[:-1],
                        (F.col("l_ArrDelay") + F.col("r_ArrDelay")).alias("TotDelay"))
