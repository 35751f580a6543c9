"""Scheduled clocks (``HHmm`` integers) and flight labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flight_label(carrier: Column, number: Column) -> Column:
    """``'MQ 4278'``: carrier code, a space and the flight number."""
    return F.concat(carrier, F.lit(" "), number)


def departure_text(date: Column, clock: Column) -> Column:
    """``'HH:mm dd/MM/yyyy'`` from a DATE and an ``HHmm`` clock.

    Hours and minutes come straight from the clock and the day from the date,
    so no time-zone or daylight-saving shift can apply.
    """
    hh = F.lpad(F.floor(clock / 100).cast("string"), 2, "0")
    mm = F.lpad((clock % 100).cast("string"), 2, "0")
    return F.concat(hh, F.lit(":"), mm, F.lit(" "), F.date_format(date, "dd/MM/yyyy"))
