"""Null-safe type conversions that never raise, whatever the ANSI setting.

Each conversion is one pattern test and one cast, which keeps the generated
code small when many fields are converted and tested in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_FORMAT = "yyyy-MM-dd"

# Decimal numbers, optionally signed, with an optional exponent; no NaN or Infinity.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Whole numbers, optionally written with a zero fraction such as '1857.0' or '1548.00'.
INTEGER_PATTERN = r"^\s*[+-]?\d+(\.0*)?\s*$"


def as_double(c: Column) -> Column:
    """Text or number to DOUBLE; anything that is not a finite decimal number is null."""
    text = c.cast("string")
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))


def as_int(c: Column) -> Column:
    """Text or number to INT.  ``'1548.00'`` and ``'1857.0'`` convert; values with a
    fractional part or out of range become null."""
    text = c.cast("string")
    return F.when(text.rlike(INTEGER_PATTERN),
                  F.trim(text).try_cast("double").try_cast("int"))


def as_date(c: Column) -> Column:
    """``yyyy-MM-dd`` text to DATE; impossible dates become null."""
    return F.try_to_date(c.cast("string"), DATE_FORMAT)


def typed(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """Convert column ``c`` of type ``source`` into ``target`` without raising."""
    if source == target:
        return c
    if isinstance(target, T.DateType):
        if isinstance(source, (T.TimestampType, T.TimestampNTZType)):
            return F.to_date(c)
        return as_date(c)
    if isinstance(target, T.IntegerType):
        if isinstance(source, (T.ShortType, T.ByteType, T.LongType)):
            return c.try_cast("int")
        if isinstance(source, (T.DoubleType, T.FloatType, T.DecimalType)):
            return F.when(c == F.floor(c), c.try_cast("int"))
        return as_int(c)
    if isinstance(target, T.DoubleType):
        if isinstance(source, (T.IntegerType, T.LongType, T.ShortType, T.FloatType, T.DecimalType)):
            return c.cast("double")
        return as_double(c)
    if isinstance(target, T.StringType):
        return c.cast("string")
    return c.try_cast(target)

