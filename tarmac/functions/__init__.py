"""Column expressions shared by the operators.

Everything here builds a :class:`pyspark.sql.Column` from built-in Spark
functions, so it stays inside whole-stage code generation.
"""

from tarmac.functions.convert import (
    as_date,
    as_double,
    as_int,
    typed,
)
from tarmac.functions.clock import departure_text, flight_label
from tarmac.functions.csvtext import csv_fields, csv_value
from tarmac.functions.normal import normal_survival

__all__ = [
    "as_date",
    "as_double",
    "as_int",
    "typed",
    "departure_text",
    "flight_label",
    "csv_fields",
    "csv_value",
    "normal_survival",
]
