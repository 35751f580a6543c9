"""Streaming questions over the flight topic.

Every job takes the topic, a work folder (checkpoints, quarantine and
results live below it) and its parameters, runs over all input available now
and returns its current result.  Running a job again with the same work
folder resumes from its checkpoints and counts no message twice.

Running aggregates keep one state row per key in Spark's state store and emit
the complete aggregate after each trigger; rankings that streaming cannot
express (per-origin top k) are applied to that emitted aggregate, whose size
is bounded by the number of keys.  No watermark is used: late messages count
however late, as in the batch answers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators import airports as ap
from tarmac.operators import answers as an
from tarmac.operators import delays as dl
from tarmac.operators import itineraries as it
from tarmac.operators import kv
from tarmac.operators.messages import decode_with_reason
from tarmac.operators.ordering import top_k_positioned, with_position
from tarmac.schema import CORE_NAMES, CORE_SCHEMA, TOPIC_SCHEMA
from tarmac.session import cut_lineage
from tarmac.sources.stores import KeyValueStore
from tarmac.sources.tables import read_if_there
from tarmac.sources.topic import FolderTopic
from tarmac.streaming.runner import (
    complete_mode_writer,
    decoded_stream,
    ensure_result,
    quarantine_writer,
    rejected,
    run_available,
)

_DAY = 86_400_000_000


def _running(spark: SparkSession, topic, work: str,
             grouped: Callable[[DataFrame], DataFrame],
             finish: Callable[[DataFrame], DataFrame],
             limit_per_trigger: int | None = None) -> DataFrame:
    accepted, rejects = decoded_stream(topic.read_stream(spark, limit_per_trigger))
    aggregate = grouped(accepted)
    result = f"{work}/result"
    ensure_result(spark, result, finish(spark.createDataFrame([], aggregate.schema)))
    run_available([
        quarantine_writer(rejects, f"{work}/rejects", f"{work}/checkpoints/rejects"),
        complete_mode_writer(aggregate, finish, result, f"{work}/checkpoints/result"),
    ])
    return spark.read.parquet(result)


def stream_best_carriers(spark: SparkSession, topic, work: str, k: int = 10,
                         limit_per_trigger: int | None = None) -> DataFrame:
    """Running ten carriers with the lowest mean arrival delay."""
    def finish(means: DataFrame) -> DataFrame:
        return top_k_positioned(means, k, F.col("AvgArrDelay").asc(), F.col("UniqueCarrier").asc())

    return _running(spark, topic, work, dl.carrier_delay, finish, limit_per_trigger)


def stream_weekday_ranking(spark: SparkSession, topic, work: str,
                           limit_per_trigger: int | None = None) -> DataFrame:
    """Running ranking of weekdays (as sent) by mean arrival delay."""
    def grouped(f: DataFrame) -> DataFrame:
        return dl.mean_delay(f, ["DayOfWeek"], "ArrDelay")

    def finish(means: DataFrame) -> DataFrame:
        return with_position(means, F.col("AvgArrDelay").asc(), F.col("DayOfWeek").asc())

    return _running(spark, topic, work, grouped, finish, limit_per_trigger)


def _per_origin_top(entity: str, k: int) -> Callable[[DataFrame], DataFrame]:
    def finish(means: DataFrame) -> DataFrame:
        ranked = dl.rank_within_origin(means, entity, "AvgDepDelay", k, ties=False)
        return ranked.select("Origin", F.col("rank").alias("position"), entity, "AvgDepDelay")
    return finish


def stream_top_carriers(spark: SparkSession, topic, work: str, origins: Iterable[str],
                        k: int = 10, limit_per_trigger: int | None = None) -> DataFrame:
    """Running best ``k`` carriers by mean departure delay at each listed origin.
    One query serves all origins; the origin filter runs before the state."""
    origins = list(origins)

    def grouped(f: DataFrame) -> DataFrame:
        return dl.origin_carrier_delay(dl.for_origins(f, origins))

    return _running(spark, topic, work, grouped, _per_origin_top("UniqueCarrier", k), limit_per_trigger)


def stream_top_destinations(spark: SparkSession, topic, work: str, origins: Iterable[str],
                            k: int = 10, limit_per_trigger: int | None = None) -> DataFrame:
    """Running best ``k`` destinations by mean departure delay from each listed origin."""
    origins = list(origins)

    def grouped(f: DataFrame) -> DataFrame:
        return dl.route_departure_delay(dl.for_origins(f, origins))

    return _running(spark, topic, work, grouped, _per_origin_top("Dest", k), limit_per_trigger)


def stream_route_delay(spark: SparkSession, topic, work: str, routes: Iterable[tuple[str, str]],
                       limit_per_trigger: int | None = None) -> DataFrame:
    """Running mean arrival delay of the listed directed routes."""
    routes = list(routes)

    def grouped(f: DataFrame) -> DataFrame:
        return dl.route_arrival_delay(dl.for_routes(spark, f, routes))

    return _running(spark, topic, work, grouped, lambda b: b.select("Origin", "Dest", "AvgArrDelay"),
                    limit_per_trigger)


def stream_airport_popularity(spark: SparkSession, topic, work: str,
                              limit_per_trigger: int | None = None) -> DataFrame:
    """Running departures plus arrivals per airport."""
    return _running(spark, topic, work, ap.airport_popularity,
                    lambda b: b.select("Airport", "Movements"), limit_per_trigger)


def stream_route_count(spark: SparkSession, topic, work: str,
                       limit_per_trigger: int | None = None) -> DataFrame:
    """Running number of distinct directed routes; the state holds one row per route."""
    def grouped(f: DataFrame) -> DataFrame:
        return f.groupBy("Origin", "Dest").count()

    def finish(routes: DataFrame) -> DataFrame:
        return routes.groupBy().agg(F.count(F.lit(1)).alias("routes"))

    return _running(spark, topic, work, grouped, finish, limit_per_trigger)


def stream_kv_origin_carrier(spark: SparkSession, topic, work: str, store: KeyValueStore,
                             origins: Iterable[str], k: int = 10,
                             limit_per_trigger: int | None = None) -> DataFrame:
    """Keep the store's ``origin_carrier_delay`` table equal to each listed
    origin's current best ``k`` carriers.

    After every trigger the items whose value changed are upserted and the
    keys of listed origins that left the top ``k`` are deleted; keys of other
    origins are never touched.  Returns the table with ``written`` true for
    keys whose value this run wrote.
    """
    origins = list(origins)
    started = spark.range(1).select(F.current_timestamp()).first()[0]
    accepted, rejects = decoded_stream(topic.read_stream(spark, limit_per_trigger))
    means = dl.origin_carrier_delay(dl.for_origins(accepted, origins))
    listed = F.split(F.col("item_key"), "-", 2).getItem(0).isin(origins)

    def sink(batch: DataFrame, batch_id: int) -> None:
        top = dl.rank_within_origin(batch, "UniqueCarrier", "AvgDepDelay", k, ties=False)
        items = cut_lineage(kv.origin_carrier_items(top))
        stored = store.read(spark).where(F.col("table_name") == kv.ORIGIN_CARRIER_TABLE)
        changed = items.join(stored.select("item_key", F.col("item_value").alias("_old")),
                             "item_key", "left").where(
            F.col("_old").isNull() | (F.col("_old") != F.col("item_value"))).drop("_old")
        evicted = stored.where(listed).join(items.select("item_key"), "item_key", "left_anti")
        store.apply(spark, changed, evicted)

    run_available([
        quarantine_writer(rejects, f"{work}/rejects", f"{work}/checkpoints/rejects"),
        means.writeStream.outputMode("complete").foreachBatch(sink)
        .option("checkpointLocation", f"{work}/checkpoints/store"),
    ])
    after = store.read(spark).where(F.col("table_name") == kv.ORIGIN_CARRIER_TABLE)
    return after.select("item_key", F.col("item_value").try_cast("double").alias("avg_delay"),
                        (F.col("updated_at") >= F.lit(started)).alias("written"))


def _latest_compaction(spark: SparkSession, legs_root: str, before: int | None = None) -> int | None:
    compacted = read_if_there(spark, f"{legs_root}/compacted", T.StructType([T.StructField("upto", T.LongType())]))
    if before is not None:
        compacted = compacted.where(F.col("upto") < before)
    row = compacted.agg(F.max("upto")).first()
    return None if row is None or row[0] is None else int(row[0])


def _stored_legs(spark: SparkSession, legs_root: str, upto: int | None = None,
                 before: int | None = None) -> DataFrame:
    """The latest compacted best legs (below ``before`` when given) plus every
    batch written after that compaction, up to ``upto``."""
    mark = _latest_compaction(spark, legs_root, before)
    batches = spark.read.parquet(f"{legs_root}/batches")
    if upto is not None:
        batches = batches.where(F.col("batch") <= upto)
    if mark is None:
        return batches.drop("batch")
    compacted = spark.read.parquet(f"{legs_root}/compacted").where(F.col("upto") == mark)
    return compacted.drop("upto").unionByName(batches.where(F.col("batch") > mark).drop("batch"))


def current_best_legs(spark: SparkSession, legs_root: str) -> DataFrame:
    """Best legs over everything the job has stored: the best of the union of
    per-batch bests is the best overall, ties included."""
    return it.best_of(_stored_legs(spark, legs_root))


def current_itineraries(spark: SparkSession, legs_root: str, gap_days: int = it.GAP_DAYS) -> DataFrame:
    """Trips over the best legs stored by a :func:`stream_itineraries` job."""
    return it.itineraries_from_best(current_best_legs(spark, legs_root), gap_days)


def keep_best_legs(spark: SparkSession, topic, work: str, year: int = 2008,
                   limit_per_trigger: int | None = None) -> str:
    """Run the best-leg store of :func:`stream_itineraries` and return its folder."""
    stream_itineraries(spark, topic, work, year, limit_per_trigger)
    return f"{work}/legs"


def stream_find_trips(spark: SparkSession, topic, work: str, requests: DataFrame, year: int = 2008,
                      limit_per_trigger: int | None = None) -> DataFrame:
    """Answer trip look-ups (origin, connection, destination, first date) over
    the stream's current best legs."""
    legs = keep_best_legs(spark, topic, work, year, limit_per_trigger)
    return it.find_trips_from_best(current_best_legs(spark, legs), requests)


def stream_find_by_flights(spark: SparkSession, topic, work: str, requests: DataFrame,
                           year: int = 2008, limit_per_trigger: int | None = None) -> DataFrame:
    """Answer trip look-ups by flights over the stream's current best legs."""
    legs = keep_best_legs(spark, topic, work, year, limit_per_trigger)
    return it.find_by_flights_from_best(current_best_legs(spark, legs), requests)


def stream_itineraries(spark: SparkSession, topic, work: str, year: int = 2008,
                       limit_per_trigger: int | None = None, compact_every: int = 50) -> DataFrame:
    """Best two-leg trips over the whole stream, including trips whose legs
    arrive in different micro-batches.

    Each micro-batch writes its best legs to ``legs/batches/batch=<id>``; a
    replayed batch overwrites its own folder, so legs are never doubled.  Every
    ``compact_every`` batches the current best legs are written once more as
    ``legs/compacted/upto=<id>``, and readers take the latest compaction plus
    the batches after it, so reading the answer does not slow down as the
    stream ages.  The legs live beside the checkpoint and together are the
    state of the job.
    """
    accepted, rejects = decoded_stream(topic.read_stream(spark, limit_per_trigger))
    legs_root = f"{work}/legs"
    empty = it.best_legs(spark.createDataFrame([], accepted.schema), year)
    ensure_result(spark, f"{legs_root}/batches/batch=-1", empty)

    def sink(batch: DataFrame, batch_id: int) -> None:
        it.best_legs(batch, year).write.mode("overwrite").parquet(f"{legs_root}/batches/batch={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            # Built only from compactions below this batch, so a replay of the
            # batch recomputes the same set instead of reading its own output.
            merged = it.best_of(_stored_legs(spark, legs_root, upto=batch_id, before=batch_id))
            cut_lineage(merged).write.mode("overwrite").parquet(
                f"{legs_root}/compacted/upto={batch_id}")

    run_available([
        quarantine_writer(rejects, f"{work}/rejects", f"{work}/checkpoints/rejects"),
        accepted.writeStream.foreachBatch(sink).option("checkpointLocation", f"{work}/checkpoints/legs"),
    ])
    return current_itineraries(spark, legs_root)


def stream_itineraries_per_batch(spark: SparkSession, topic, work: str, year: int = 2008,
                                 limit_per_trigger: int | None = None) -> DataFrame:
    """Best two-leg trips computed inside each micro-batch on its own; trips
    whose legs arrive in different batches are not found.  Returns every
    batch's trips with the batch id."""
    accepted, rejects = decoded_stream(topic.read_stream(spark, limit_per_trigger))
    trips_path = f"{work}/trips"
    empty = it.itineraries(spark.createDataFrame([], accepted.schema), year)
    ensure_result(spark, f"{trips_path}/batch=-1", empty)

    def sink(batch: DataFrame, batch_id: int) -> None:
        it.itineraries(batch, year).write.mode("overwrite").parquet(f"{trips_path}/batch={batch_id}")

    run_available([
        quarantine_writer(rejects, f"{work}/rejects", f"{work}/checkpoints/rejects"),
        accepted.writeStream.foreachBatch(sink).option("checkpointLocation", f"{work}/checkpoints/trips"),
    ])
    return spark.read.parquet(trips_path).select(F.col("batch").cast("bigint").alias("batch"),
                                                 *it.ITINERARY_COLUMNS)


def stream_ingest_messages(spark: SparkSession, topic, table_path: str, checkpoint_path: str,
                           quarantine_path: str | None = None,
                           limit_per_trigger: int | None = None) -> DataFrame:
    """Land accepted messages in a Parquet table partitioned by flight year and
    rejects in a quarantine table, each through Spark's exactly-once file sink:
    a file is visible only once its micro-batch is committed in the sink's
    log, so restarts and replays neither lose nor duplicate messages."""
    accepted, rejects = decoded_stream(topic.read_stream(spark, limit_per_trigger))
    landed = (accepted.withColumn("FlightYear", F.year("FlightDate"))
              .writeStream.format("parquet").outputMode("append").partitionBy("FlightYear")
              .option("path", table_path).option("checkpointLocation", f"{checkpoint_path}/landed"))
    run_available([
        landed,
        quarantine_writer(rejects, quarantine_path or f"{table_path}_rejects",
                          f"{checkpoint_path}/rejects"),
    ])
    kinds = {f.name: f.dataType for f in TOPIC_SCHEMA.fields}
    schema = T.StructType([*(T.StructField(n, kinds[n]) for n in ("topic_partition", "topic_offset")), *CORE_SCHEMA.fields])
    return spark.read.schema(schema).parquet(table_path).select(schema.names)


BOARDS_SCHEMA = "ingest_date date, board string, origin string, position int, entry string, avg_delay double"


def live_boards(spark: SparkSession, topic, output: str, checkpoint: str, k: int = 10, printed: int = 50,
                limit_per_trigger: int | None = None) -> DataFrame:
    """Keep all delay boards over the flight topic and log every board after each micro-batch.

    The boards are those of :func:`tarmac.operators.answers.delay_boards`, over every
    accepted message so far, however late it came.  Each micro-batch writes its boards
    to ``<output>/boards/batch=<id>`` with the last day (UTC) on which a message arrived,
    and prints the first ``printed`` rows with whole cells.  Rejected messages go to
    ``<output>/rejects`` with their reason.  Returns :func:`logged_boards`.

    One running aggregate serves all boards; its state is a row per route, carrier and
    weekday.  A run reads all messages there are and stops.  The next one goes on from
    ``checkpoint``, and a repeated micro-batch replaces its own boards.
    """
    decoded = decode_with_reason(topic.read_stream(spark, limit_per_trigger), "ingest_time")
    # Rejected messages count under empty keys, for the day they arrived.
    fields = [F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in (*an.TOTAL_KEYS, "ArrDelay", "DepDelay")]
    totals = an.flight_totals(decoded.select("ingest_time", *fields), F.max("ingest_time").alias("last"))
    log = f"{output}/boards"
    ensure_result(spark, f"{log}/batch=-1", spark.createDataFrame([], BOARDS_SCHEMA))

    def sink(batch: DataFrame, batch_id: int) -> None:
        seen = cut_lineage(batch)
        day = seen.agg(F.date_from_unix_date(F.floor(F.unix_micros(F.max("last")) / _DAY).cast("int"))).first()[0]
        boards = an.delay_boards(an.delay_answers(seen.where("UniqueCarrier IS NOT NULL")), k)
        boards.select(F.lit(day).cast("date").alias("ingest_date"), "*").write.mode("overwrite").parquet(f"{log}/batch={batch_id}")
        spark.read.parquet(f"{log}/batch={batch_id}").orderBy("origin", "board", "position").show(printed, truncate=False)

    run_available([
        quarantine_writer(rejected(decoded), f"{output}/rejects", f"{checkpoint}/rejects"),
        totals.writeStream.outputMode("complete").foreachBatch(sink).option("checkpointLocation", f"{checkpoint}/boards"),
    ])
    return logged_boards(spark, output)


def logged_boards(spark: SparkSession, output: str) -> DataFrame:
    """The boards as they stood at the end of each day: those of the day's last micro-batch."""
    log = spark.read.schema(f"{BOARDS_SCHEMA}, batch bigint").parquet(f"{output}/boards")
    last = log.groupBy("ingest_date").agg(F.max("batch").alias("batch"))
    return log.join(F.broadcast(last), ["ingest_date", "batch"]).drop("batch")


def replay_by_day(spark: SparkSession, topic, folder: str, run: Callable[[FolderTopic], DataFrame]) -> DataFrame | None:
    """Copy a stored topic to ``folder`` one day (UTC) of arrival after another, and ``run`` a job after each.

    Shows how a job would have gone had it run daily.  Returns the last run's result,
    or None for a topic without messages.
    """
    messages = topic.read(spark)
    days = messages.select(F.floor(F.unix_micros("ingest_time") / _DAY).alias("day")).distinct().orderBy("day").collect()
    replayed, result = FolderTopic(folder), None
    for (day,) in days:
        begin, end = (F.timestamp_micros(F.lit(d * _DAY)) for d in (day, day + 1))
        messages.where((F.col("ingest_time") >= begin) & (F.col("ingest_time") < end)).write.mode("append").parquet(folder)
        result = run(replayed)
    return result
