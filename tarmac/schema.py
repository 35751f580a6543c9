"""Column profiles and schemas of the flight data.

One typed schema is used everywhere inside the library; the string wire schema
of flight messages is derived from it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve columns of a cleaned flight, in table order.
CORE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("DayOfWeek", T.IntegerType()),
    ("FlightDate", T.DateType()),
    ("UniqueCarrier", T.StringType()),
    ("FlightNum", T.StringType()),
    ("Origin", T.StringType()),
    ("Dest", T.StringType()),
    ("CRSDepTime", T.IntegerType()),
    ("DepTime", T.IntegerType()),
    ("DepDelay", T.DoubleType()),
    ("CRSArrTime", T.IntegerType()),
    ("ArrTime", T.IntegerType()),
    ("ArrDelay", T.DoubleType()),
]
CORE_NAMES = [name for name, _ in CORE_COLUMNS]

# The extended profile: calendar parts, airline id and floored delays, no FlightNum.
EXTENDED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("Year", T.IntegerType()),
    ("Month", T.IntegerType()),
    ("DayofMonth", T.IntegerType()),
    ("DayOfWeek", T.IntegerType()),
    ("FlightDate", T.DateType()),
    ("UniqueCarrier", T.StringType()),
    ("AirlineID", T.IntegerType()),
    ("Origin", T.StringType()),
    ("Dest", T.StringType()),
    ("CRSDepTime", T.IntegerType()),
    ("DepTime", T.IntegerType()),
    ("DepDelay", T.DoubleType()),
    ("DepDelayMinutes", T.DoubleType()),
    ("CRSArrTime", T.IntegerType()),
    ("ArrTime", T.IntegerType()),
    ("ArrDelay", T.DoubleType()),
    ("ArrDelayMinutes", T.DoubleType()),
]
EXTENDED_NAMES = [name for name, _ in EXTENDED_COLUMNS]

# Flags that exist only before cleaning.
FLAG_COLUMNS = ["Cancelled", "Diverted"]

# Columns the cleaning keeps from a raw file: the core columns plus the flags.
KEPT_RAW_NAMES = CORE_NAMES + FLAG_COLUMNS

# The 25 record columns of a raw monthly file, typed.  Files name them in a
# header whose order differs from file to file.
RECORD_COLUMNS: list[tuple[str, T.DataType]] = [
    ("Year", T.IntegerType()),
    ("Month", T.IntegerType()),
    ("DayofMonth", T.IntegerType()),
    ("DayOfWeek", T.IntegerType()),
    ("FlightDate", T.DateType()),
    ("UniqueCarrier", T.StringType()),
    ("AirlineID", T.IntegerType()),
    ("TailNum", T.StringType()),
    ("FlightNum", T.StringType()),
    ("Origin", T.StringType()),
    ("OriginCityName", T.StringType()),
    ("Dest", T.StringType()),
    ("DestCityName", T.StringType()),
    ("CRSDepTime", T.IntegerType()),
    ("DepTime", T.IntegerType()),
    ("DepDelay", T.DoubleType()),
    ("DepDelayMinutes", T.DoubleType()),
    ("CRSArrTime", T.IntegerType()),
    ("ArrTime", T.IntegerType()),
    ("ArrDelay", T.DoubleType()),
    ("ArrDelayMinutes", T.DoubleType()),
    ("Cancelled", T.DoubleType()),
    ("CancellationCode", T.StringType()),
    ("Diverted", T.DoubleType()),
    ("Distance", T.DoubleType()),
]
RECORD_NAMES = [name for name, _ in RECORD_COLUMNS]

# The raw table as a CSV reader with type inference delivers it (one fixed
# schema, so no file is inferred on its own).
RAW_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name in ("DepTime", "ArrTime") else
                      (T.StringType() if name == "FlightDate" else dtype), True)
        for name, dtype in RECORD_COLUMNS
    ]
    + [T.StructField("SourceFile", T.StringType(), True)]
)


def struct_of(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


CORE_SCHEMA = struct_of(CORE_COLUMNS)
EXTENDED_SCHEMA = struct_of(EXTENDED_COLUMNS)
RECORD_SCHEMA = struct_of(RECORD_COLUMNS)

# A flight message carries the twelve core fields, every one as a string.
WIRE_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in CORE_NAMES])

# A topic as the stream and batch readers expose it (the shape of a Kafka
# record after renaming): partition, offset, arrival time and the payload.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType(), True),
        T.StructField("topic_offset", T.LongType(), True),
        T.StructField("ingest_time", T.TimestampType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# Committed consumer positions.
OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("consumer_group", T.StringType(), True),
        T.StructField("topic_partition", T.IntegerType(), True),
        T.StructField("committed_offset", T.LongType(), True),
        T.StructField("committed_at", T.TimestampType(), True),
    ]
)

# Items of the key-value store, one row per (table_name, item_key).
STORE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), True),
        T.StructField("item_key", T.StringType(), True),
        T.StructField("key_type", T.StringType(), True),
        T.StructField("item_value", T.StringType(), True),
        T.StructField("value_type", T.StringType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
    ]
)

# Files of a raw CSV folder, one row per text line.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
