"""Flight messages: encoding flights as JSON, decoding and quarantining.

A message is a UTF-8 JSON object with the twelve core fields, each a string.
Decoding parses every message once with a fixed all-string wire schema and
then converts the fields; a message that fails any test is routed to the
rejects with the first reason that applies, so accepted and rejected rows
always add up to the messages read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions import as_date, as_double, as_int
from tarmac.operators.joins import checked_broadcast
from tarmac.schema import CORE_COLUMNS, CORE_NAMES, WIRE_SCHEMA

NULL_VALUE, BAD_JSON, MISSING_FIELD, BAD_VALUE = "null_value", "bad_json", "missing_field", "bad_value"


# A name whose value does not begin with a quote.
_NO_STRING = r'"\s*:\s*[^"\s]'


def _field(name: str, dtype: T.DataType) -> Column:
    raw = F.col("_" + name)
    if isinstance(dtype, T.IntegerType):
        return as_int(raw)
    if isinstance(dtype, T.DoubleType):
        return as_double(raw)
    if isinstance(dtype, T.DateType):
        return as_date(raw)
    return F.nullif(raw, F.lit(""))


def _parsed(text: Column, kind: str) -> Column:
    """The JSON object ``text``, its fields read as ``kind``, and behind it an object with its hash.

    Spark's parser stops after the first value.  Read as an array with the hash at its
    end, text behind the object adds elements, breaks the array or leaves another hash.
    """
    fields = ", ".join(f"{name} {kind}" for name in CORE_NAMES)
    return F.from_json(F.concat(F.lit("["), text, F.lit(',{"_mark":"'), F.xxhash64(text).cast("string"), F.lit('"}]')), f"array<struct<{fields}, _mark string>>",
                       {"allowSingleQuotes": "false"})


def with_fields(messages: DataFrame) -> DataFrame:
    """Add the twelve fields of ``value_text`` as text (``_DayOfWeek`` and so on), and ``_object``.

    All are null unless the text is one JSON object in valid UTF-8.
    A missing field is null, and one that is no string is empty.  Reading a number as
    text would hide that, so messages that may hold one (or escape a name) are read with
    their types.
    The fields come from a one-row generator, so each message is parsed once.
    """
    text = F.col("value_text")
    plain = F.is_valid_utf8(text) & ~text.rlike(_NO_STRING) & ~text.contains("\\u")
    parsed = messages.withColumn("_plain", F.when(plain, _parsed(text, "string")))
    parsed = parsed.withColumn("_typed", F.when(F.is_valid_utf8(text) & F.col("_plain").isNull(), _parsed(text, "variant")))

    def told(name: str) -> Column:
        value = F.col("_typed")[0][name]
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")).when(value.isNotNull(), "")

    def whole(both: str) -> Column:
        return (F.size(both) == 2) & F.get(both, F.lit(0)).isNotNull() & (F.get(both, F.lit(1))["_mark"] == F.xxhash64(text).cast("string"))

    found = F.lit(True).alias("_object")
    fields = F.when(whole("_plain"), F.struct(found, *(F.col("_plain")[0][n].alias("_" + n) for n in CORE_NAMES))).when(
        whole("_typed"), F.struct(found, *(told(n).alias("_" + n) for n in CORE_NAMES)))
    return parsed.select(*messages.columns, F.inline(F.array(fields)))


def decode_with_reason(topic: DataFrame, *keep: str) -> DataFrame:
    """Every message with its typed fields and ``reason`` (null when accepted).

    Keeps topic_partition, topic_offset, the value as text, the 12 fields and the columns in ``keep``.
    The message is parsed once; the typed fields are produced by a one-row
    generator, so filters on the outcome are applied to the produced fields
    instead of being pushed down into copies of the parse.
    """
    text = F.col("value").cast("string")
    parsed = with_fields(topic.select("topic_partition", "topic_offset", *keep, text.alias("value_text")))
    absent = F.lit(False)
    for name in CORE_NAMES:
        absent = absent | F.col("_" + name).isNull()
    fields = F.struct(F.col("_object").isNull().alias("_bad"), absent.alias("_absent"), *[_field(name, dtype).alias(name) for name, dtype in CORE_COLUMNS])
    typed = parsed.select("topic_partition", "topic_offset", *keep, "value_text", F.inline(F.array(fields)))
    any_bad = F.lit(False)
    for name in CORE_NAMES:
        any_bad = any_bad | F.col(name).isNull()
    reason = (F.when(F.col("value_text").isNull(), F.lit(NULL_VALUE))
              .when(F.col("_bad"), F.lit(BAD_JSON))
              .when(F.col("_absent"), F.lit(MISSING_FIELD))
              .when(any_bad, F.lit(BAD_VALUE)))
    return typed.select("topic_partition", "topic_offset", *keep, "value_text", *CORE_NAMES,
                        reason.alias("reason"))


def decode_flight_messages(topic: DataFrame) -> DataFrame:
    """Accepted messages as typed flight rows with their topic position."""
    return (decode_with_reason(topic).where(F.col("reason").isNull())
            .select("topic_partition", "topic_offset", *CORE_NAMES))


def message_rejects(topic: DataFrame) -> DataFrame:
    """Rejected messages with the value as text and the reason."""
    return (decode_with_reason(topic).where(F.col("reason").isNotNull())
            .select("topic_partition", "topic_offset", F.col("value_text").alias("value"), "reason"))


def rebase_year(flights: DataFrame, year: int = 2008) -> DataFrame:
    """Move every flight date into ``year``, keeping month and day; a 29 February
    that does not exist there becomes null.  The stored weekday is kept."""
    moved = F.try_to_date(F.concat(F.lit(str(year)), F.date_format("FlightDate", "-MM-dd")),
                          "yyyy-MM-dd")
    return flights.withColumn("FlightDate", moved)


def wire_fields(flights: DataFrame) -> DataFrame:
    """The twelve fields as message text: integers plainly, actual clocks and
    delays with one decimal, dates as ``yyyy-MM-dd``."""
    def one_decimal(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.format_string("%.1f", F.col(c).cast("double")))

    def integer(c: str) -> Column:
        return F.col(c).cast("bigint").cast("string")

    return flights.select(
        integer("DayOfWeek").alias("DayOfWeek"),
        F.date_format("FlightDate", "yyyy-MM-dd").alias("FlightDate"),
        F.col("UniqueCarrier").cast("string").alias("UniqueCarrier"),
        F.col("FlightNum").cast("string").alias("FlightNum"),
        F.col("Origin").cast("string").alias("Origin"),
        F.col("Dest").cast("string").alias("Dest"),
        integer("CRSDepTime").alias("CRSDepTime"),
        one_decimal("DepTime").alias("DepTime"),
        one_decimal("DepDelay").alias("DepDelay"),
        integer("CRSArrTime").alias("CRSArrTime"),
        one_decimal("ArrTime").alias("ArrTime"),
        one_decimal("ArrDelay").alias("ArrDelay"),
    )


def encode_flights(flights: DataFrame, year: int | None = 2008) -> DataFrame:
    """One message per flight: ``value`` is the UTF-8 JSON object of the twelve
    string fields (nulls written out), after moving dates into ``year``."""
    moved = rebase_year(flights, year) if year is not None else flights
    fields = wire_fields(moved)
    value = F.to_json(F.struct(*CORE_NAMES), {"ignoreNullFields": "false"})
    return fields.select(F.encode(value, "UTF-8").alias("value"))


def wire_values(messages: DataFrame) -> DataFrame:
    """The field texts of messages, decoded with the all-string wire schema."""
    return messages.select(F.from_json(F.col("value").cast("string"), WIRE_SCHEMA).alias("m")).select("m.*")


def consume_from(topic: DataFrame, committed: DataFrame, group: str) -> DataFrame:
    """Messages at or after ``group``'s committed position in their partition.

    A partition without a committed position starts at its first message.
    ``committed`` holds one row per group and partition, so the per-group
    positions are a small table joined to the messages by partition.  The lowest
    of them also filters the scan, which thus skips stored data that was
    consumed in all partitions.
    """
    starts = checked_broadcast(committed.where(F.col("consumer_group") == group)
                               .select("topic_partition", F.col("committed_offset").alias("_start")))
    fresh = F.collect_set(F.when(F.col("_start").isNull(), F.col("topic_partition")))
    lowest, known = starts.agg(F.min("_start"), F.array_except(F.collect_set("topic_partition"), fresh)).first()
    if known:
        topic = topic.where((F.col("topic_offset") >= lowest) | F.col("topic_partition").isNull() | ~F.col("topic_partition").isin(known))
    joined = topic.join(starts, "topic_partition", "left")
    return joined.where(F.col("_start").isNull() | (F.col("topic_offset") >= F.col("_start"))).drop("_start")


def start_positions(committed: DataFrame, group: str) -> dict[int, int]:
    """``group``'s committed position in each partition, one entry per partition of the topic."""
    rows = (committed.where((F.col("consumer_group") == group) & F.col("committed_offset").isNotNull())
            .groupBy("topic_partition").agg(F.min("committed_offset").alias("start")).collect())
    return {r.topic_partition: r.start for r in rows}


def next_positions(consumed: DataFrame, group: str) -> DataFrame:
    """Positions to commit after ``consumed``: per partition, one past the last offset."""
    return consumed.groupBy("topic_partition").agg(
        (F.max("topic_offset") + 1).alias("committed_offset")
    ).select(F.lit(group).alias("consumer_group"), "topic_partition", "committed_offset",
             F.current_timestamp().alias("committed_at"))


def group_starts(partitions: DataFrame, committed: DataFrame) -> DataFrame:
    """Where every consumer group resumes each of ``partitions`` (topic_partition).

    Returns (consumer_group, topic_partition, start_offset); the start is null, which
    means the first message, if the group has no position there.  The names of the
    groups pass through the driver.
    """
    groups = [r.consumer_group for r in committed.select("consumer_group").distinct().collect()]
    named = F.array(*map(F.lit, groups)).cast("array<string>")
    known = committed.groupBy("consumer_group", "topic_partition").agg(F.min("committed_offset").alias("start_offset"))
    return partitions.select(F.explode(named).alias("consumer_group"), "topic_partition").join(known, ["consumer_group", "topic_partition"], "left")


def first_starts(starts: DataFrame) -> DataFrame:
    """Per partition the earliest start of all groups; null if one begins at the first message."""
    known = F.count("start_offset") == F.count(F.lit(1))
    return starts.groupBy("topic_partition").agg(F.when(known, F.min("start_offset")).alias("_first"))


def read_counts(starts: DataFrame, decoded: DataFrame) -> DataFrame:
    """What each group reads of the ``decoded`` messages, and its position after them.

    Adds accepted, rejected and next_offset to ``starts`` and fills in missing starts.
    The starts of all groups cut a partition into stretches.  Messages are counted per
    stretch, and a group's counts are the sum of those behind its start, so messages
    are not multiplied by the groups that read them.
    """
    def stretch(offset: str) -> Column:
        return F.size(F.filter("_cuts", lambda cut: cut <= F.coalesce(F.col(offset), F.lit(-1))))

    cuts = checked_broadcast(starts.groupBy("topic_partition").agg(F.collect_set("start_offset").alias("_cuts")))
    counted = decoded.join(cuts, "topic_partition").groupBy("topic_partition", stretch("topic_offset").alias("_stretch")).agg(
        F.count_if(F.col("reason").isNull()).alias("accepted"), F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.min("topic_offset").alias("_low"), F.max("topic_offset").alias("_high"))
    begun = starts.join(cuts, "topic_partition").withColumn("_from", stretch("start_offset"))
    behind = (begun["topic_partition"] == counted["topic_partition"]) & (counted["_stretch"] >= begun["_from"])
    read = begun.join(counted, behind, "left").groupBy("consumer_group", begun["topic_partition"], "start_offset").agg(
        F.coalesce(F.sum("accepted"), F.lit(0)).alias("accepted"), F.coalesce(F.sum("rejected"), F.lit(0)).alias("rejected"), F.min("_low").alias("_low"), F.max("_high").alias("_high"))
    return read.select("consumer_group", "topic_partition", F.coalesce("start_offset", "_low").alias("start_offset"), "accepted", "rejected",
                       F.coalesce(F.col("_high") + 1, "start_offset").alias("next_offset"))


def matched_flights(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Every different flight on either side, how often it was sent and received, and how often it was lost or is surplus.

    Flights match if all twelve fields are equal, each one at most once.
    """
    both = sent.select(*CORE_NAMES, F.lit(1).alias("_s"), F.lit(0).alias("_r")).unionByName(received.select(*CORE_NAMES, F.lit(0).alias("_s"), F.lit(1).alias("_r")))
    return (both.groupBy(*CORE_NAMES).agg(F.sum("_s").alias("sent"), F.sum("_r").alias("received"))
            .withColumns({"lost": F.greatest(F.col("sent") - F.col("received"), F.lit(0)), "surplus": F.greatest(F.col("received") - F.col("sent"), F.lit(0))}))
