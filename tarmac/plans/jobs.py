"""Jobs that read stored data and write results.

Each job takes its input and output locations as arguments, overwrites its
own output (so a rerun replaces instead of appending) and returns the counts
it observed while writing.  Counts come from ``DataFrame.observe``, gathered
during the write itself, so no extra pass over the data is made.

Run from the command line with ``python -m tarmac.plans.jobs <job> ...``.
"""

from __future__ import annotations

import argparse
import json
import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators import answers as an
from tarmac.operators import cleaning as cl
from tarmac.operators import delays as dl
from tarmac.operators import deliveries as dv
from tarmac.operators import forecast as fc
from tarmac.operators import itineraries as it
from tarmac.operators import kv
from tarmac.operators import messages as msg
from tarmac.operators.joins import checked_broadcast
from tarmac.schema import CORE_NAMES, CORE_SCHEMA, RAW_SCHEMA
from tarmac.session import cut_lineage, stored_copy
from tarmac.sources import archives, csv_text
from tarmac.sources.stores import DynamoStore, DynamoTable, KeyValueStore, OffsetStore, VersionedTable, send_all
from tarmac.sources.tables import read_flights, read_if_there, write_flights
from tarmac.sources.topic import FolderTopic, KafkaTopic


def _read_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw table with one fixed typed schema (never inferred per file)."""
    reader = spark.read.schema(RAW_SCHEMA)
    if fmt == "csv":
        return reader.option("header", "true").option("enforceSchema", "false").csv(path)
    return reader.format(fmt).load(path)


def clean_flights_job(spark: SparkSession, input_path: str, output_path: str,
                      fmt: str = "parquet") -> dict[str, int]:
    """Clean the raw table at ``input_path`` into ``<output>/parquet`` (partitioned
    by the flight year) and a CSV copy in ``<output>/csv`` whose files each have
    one header line.  Returns rows read, completed and kept."""
    raw = _read_raw(spark, input_path, fmt)
    read_obs, done_obs, kept_obs = Observation("read"), Observation("completed"), Observation("kept")
    observed = raw.observe(read_obs, F.count(F.lit(1)).alias("n"))
    done = observed.where(cl.completed(observed)).observe(done_obs, F.count(F.lit(1)).alias("n"))
    kept = (cl.clean_flights(done).observe(kept_obs, F.count(F.lit(1)).alias("n"))
            .withColumn("FlightYear", F.year("FlightDate")))
    kept.write.mode("overwrite").partitionBy("FlightYear").parquet(f"{output_path}/parquet")
    stored = spark.read.parquet(f"{output_path}/parquet").select(*CORE_NAMES)
    stored.write.mode("overwrite").option("header", "true").csv(f"{output_path}/csv")
    return {"rows_read": read_obs.get["n"], "rows_completed": done_obs.get["n"],
            "rows_kept": kept_obs.get["n"]}


def clean_extended_job(spark: SparkSession, input_path: str, output_path: str,
                       fmt: str = "parquet") -> None:
    """Clean into the 17-column extended profile, partitioned by ``Year``."""
    ext = cl.clean_flights_extended(_read_raw(spark, input_path, fmt))
    ext.write.mode("overwrite").partitionBy("Year").parquet(output_path)


def write_report(df: DataFrame, path: str) -> None:
    """Write a small ordered result as a single CSV file with a header.  Only for
    results bounded by the number of codes (carriers, weekdays, airports)."""
    df.coalesce(1).write.mode("overwrite").option("header", "true").csv(path)


def worst_carriers_report(spark: SparkSession, input_path: str, report_path: str) -> None:
    flights = spark.read.parquet(input_path)
    write_report(dl.worst_carriers(flights).orderBy("position"), report_path)


def weekday_report(spark: SparkSession, input_path: str, report_path: str) -> None:
    flights = spark.read.parquet(input_path)
    write_report(dl.weekday_ranking(flights).orderBy("position"), report_path)


def clean_monthly_files_job(spark: SparkSession, raw_folder: str, output_path: str) -> DataFrame:
    """Read every raw monthly CSV file under ``raw_folder`` by its own header,
    clean each line, and write one combined dataset to ``<output>/flights``.
    Rejected lines go to ``<output>/rejects`` and the per-file funnel to
    ``<output>/funnel``, which is returned.  The lines are parsed once, and all
    three results come from that copy."""
    parsed = csv_text.parsed_monthly_csv(csv_text.read_lines(spark, raw_folder))
    records, rejects = csv_text.split_rejects(stored_copy(parsed, "parsed"))
    cleaned = cl.clean_flights(records, keep=("file_path",))
    cleaned.write.mode("overwrite").parquet(f"{output_path}/flights")
    rejects.write.mode("overwrite").parquet(f"{output_path}/rejects")
    funnel = cl.cleaning_funnel(records, "file_path")
    funnel.write.mode("overwrite").parquet(f"{output_path}/funnel")
    return spark.read.parquet(f"{output_path}/funnel")


def ingest_archives_job(spark: SparkSession, archive_root: str, output_path: str) -> None:
    """Parse every ZIP archive under ``archive_root`` into typed records written
    to ``<output>/records`` partitioned by ``Year``; rejects to ``<output>/rejects``.
    Every archive is unzipped once, its members in parallel."""
    parsed = archives.parsed_folder(spark, archive_root)
    records, rejects = csv_text.split_rejects(stored_copy(parsed, "parsed"), archives.MEMBER_KEYS)
    records.write.mode("overwrite").partitionBy("Year").parquet(f"{output_path}/records")
    rejects.write.mode("overwrite").parquet(f"{output_path}/rejects")


def publish_flights_job(spark: SparkSession, cleaned_path: str, topic, year: int | None = 2008) -> None:
    """Send every cleaned flight stored at ``cleaned_path`` as one unkeyed JSON
    message to ``topic`` (a FolderTopic or KafkaTopic); no header is sent."""
    flights = spark.read.parquet(cleaned_path).select(*CORE_NAMES)
    topic.append(spark, msg.encode_flights(flights, year))


def consume_job(spark: SparkSession, topic, offsets: OffsetStore, group: str) -> DataFrame:
    """Read ``topic`` from ``group``'s committed positions to its current end,
    decode the messages and commit the new positions.  The messages read are
    copied first, so the rows returned and the positions committed come
    from the same snapshot; a second run right after reads nothing."""
    committed = offsets.read(spark)
    read = msg.consume_from(topic.read(spark, msg.start_positions(committed, group)), committed, group)
    snapshot = stored_copy(msg.decode_with_reason(read), "consumed")
    offsets.commit(spark, msg.next_positions(snapshot, group))
    return (snapshot.where(F.col("reason").isNull())
            .select("topic_partition", "topic_offset", *CORE_NAMES))


def decode_job(spark: SparkSession, topic, output_path: str) -> dict[str, int]:
    """Decode every message of ``topic`` once: accepted flights to
    ``<output>/flights`` (partitioned by flight year), rejects with their reason
    to ``<output>/quarantine`` beside them.  Returns both counts."""
    decoded = stored_copy(msg.decode_with_reason(topic.read(spark)), "decoded")
    accepted = (decoded.where(F.col("reason").isNull())
                .select("topic_partition", "topic_offset", *CORE_NAMES)
                .withColumn("FlightYear", F.year("FlightDate")))
    rejects = decoded.where(F.col("reason").isNotNull()).select(
        "topic_partition", "topic_offset", F.col("value_text").alias("value"), "reason")
    accepted.write.mode("overwrite").partitionBy("FlightYear").parquet(f"{output_path}/flights")
    rejects.write.mode("overwrite").parquet(f"{output_path}/quarantine")
    return {"accepted": accepted.count(), "rejected": rejects.count()}


def export_weekday_delays(spark: SparkSession, flights: DataFrame, store: KeyValueStore) -> DataFrame:
    """Upsert every weekday's mean arrival delay into the store's weekday table;
    other tables and keys stay.  Returns the weekday table after, with
    ``written`` true for the keys this run wrote."""
    items = cut_lineage(kv.weekday_items(dl.weekday_ranking(flights)))
    store.apply(spark, items)
    after = kv.table_after(store.read(spark), kv.WEEKDAY_TABLE, items)
    return after.select(F.col("item_key").try_cast("int").alias("DayOfWeek"), "avg_delay", "written")


def export_route_delays(spark: SparkSession, flights: DataFrame, store: KeyValueStore) -> DataFrame:
    """Upsert the mean arrival delay of every route (not only listed ones) into
    the store's route table; nothing is deleted.  Returns the table after."""
    items = cut_lineage(kv.route_items(dl.route_arrival_delay(flights)))
    store.apply(spark, items)
    return kv.table_after(store.read(spark), kv.ROUTE_TABLE, items)


def sync_delays(spark: SparkSession, flights: DataFrame, store: KeyValueStore | DynamoStore) -> DataFrame:
    """Bring the store's weekday and route tables up to date, sending only what changed.

    Returns what was done for each key: (table_name, item_key, action, old_value,
    new_value).  Items that the store does not accept are sent again.  If the store
    cannot be read, nothing is sent.  Items without a result stay, as do other tables.
    """
    mine = F.col("table_name").isin(kv.WEEKDAY_TABLE, kv.ROUTE_TABLE)
    stored = cut_lineage(store.read(spark, required=True).where(mine))
    items = kv.delay_items(an.delay_answers(cut_lineage(an.flight_totals(flights))))
    log = cut_lineage(kv.compared_items(stored, items))
    changed = log.where(F.col("action").isin("insert", "update")).select(items.columns)
    if not changed.isEmpty():
        send_all(store, changed)
    return log.select("table_name", "item_key", "action", "old_value", "new_value")


def answer_from_archives(spark: SparkSession, parsed: DataFrame, output_path: str, trip_year: int = 2008) -> DataFrame:
    """From ZIP archives of monthly files to every delay ranking and the airports' popularity.

    ``parsed`` are the archives' lines as :mod:`tarmac.sources.archives` reads them, from a
    folder or a table.  Writes below ``output_path``,
    replacing what an earlier run left there: ``flights`` (clean, by year), ``rejects``
    (torn lines with archive, member and line number), ``funnel`` (rows read, completed
    and kept per monthly file), ``trips`` (the best two-leg trips of ``trip_year``) and
    ``answers``, which is returned: (answer, origin, entry, value, rank).

    Archives are parsed once, and all rankings come from one pass over the flights.
    """
    records, rejects = csv_text.split_rejects(stored_copy(parsed, "parsed"), archives.MEMBER_KEYS)
    rejects.write.mode("overwrite").parquet(f"{output_path}/rejects")
    cl.cleaning_funnel(records, *archives.MEMBER_KEYS).write.mode("overwrite").parquet(f"{output_path}/funnel")
    write_flights(cl.clean_flights(records), f"{output_path}/flights")
    flights = read_flights(spark, f"{output_path}/flights")
    it.itineraries(flights, trip_year).write.mode("overwrite").parquet(f"{output_path}/trips")
    answers = an.ranked_answers(an.delay_answers(an.flight_totals(flights)))
    answers.write.mode("overwrite").parquet(f"{output_path}/answers")
    return spark.read.schema(answers.schema).parquet(f"{output_path}/answers")


def catch_up_consumers(spark: SparkSession, topic, offsets: OffsetStore, landed_path: str) -> DataFrame:
    """Let every consumer group read ``topic`` from its committed positions to the end, and commit where it stopped.

    Returns one row per group and partition: (consumer_group, topic_partition,
    start_offset, accepted, rejected, next_offset).  A group without a position starts
    at the partition's first message.  If the positions cannot be read, nothing is done.

    Each message is decoded once, however many groups read it, and stored below
    ``landed_path``: ``messages`` with the reason of rejected ones, and ``reads`` with the
    rows returned, which tell the groups' parts (see :func:`messages_of`).  Positions
    are committed after that.
    """
    committed = cut_lineage(offsets.read(spark, required=True))
    starts = cut_lineage(msg.group_starts(topic.partition_ids(spark), committed))
    first = cut_lineage(msg.first_starts(starts))
    begin = {r.topic_partition: r._first for r in first.where("_first IS NOT NULL").collect()}
    unread = topic.read(spark, begin).join(checked_broadcast(first), "topic_partition").where("_first IS NULL OR topic_offset >= _first")
    run = f"run=r{uuid.uuid4().hex}"
    msg.decode_with_reason(unread).write.parquet(f"{landed_path}/messages/{run}")
    msg.read_counts(starts, spark.read.parquet(f"{landed_path}/messages/{run}")).write.parquet(f"{landed_path}/reads/{run}")
    done = spark.read.parquet(f"{landed_path}/reads/{run}")
    offsets.commit(spark, done.select("consumer_group", "topic_partition", F.col("next_offset").alias("committed_offset"), F.current_timestamp().alias("committed_at")))
    return done


def audit_published_flights(spark: SparkSession, flights: DataFrame, topic, output_path: str, year: int | None = 2008) -> DataFrame:
    """Compare cleaned flights, as :func:`publish_flights_job` sends them, with what ``topic`` holds.

    Returns per date and carrier the flights sent, received, lost and surplus (such as
    messages sent twice).  Writes ``<output>/lost``, a message for every lost flight that
    ``topic.append`` can send, and ``<output>/rejects``, the messages that cannot be decoded.
    """
    sent = msg.rebase_year(flights, year) if year is not None else flights
    decoded = stored_copy(msg.decode_with_reason(topic.read(spark)), "received")
    decoded.where("reason IS NOT NULL").select("topic_partition", "topic_offset", F.col("value_text").alias("value"), "reason").write.mode("overwrite").parquet(f"{output_path}/rejects")
    matched = stored_copy(msg.matched_flights(sent, decoded.where("reason IS NULL")), "matched")
    lost = matched.where("lost > 0").withColumn("_nth", F.explode(F.sequence(F.lit(1), F.col("lost"))))
    msg.encode_flights(lost, None).write.mode("overwrite").parquet(f"{output_path}/lost")
    return matched.groupBy("FlightDate", "UniqueCarrier").agg(*(F.sum(c).alias(c) for c in ("sent", "received", "lost", "surplus")))


def messages_of(spark: SparkSession, landed_path: str, group: str) -> DataFrame:
    """The messages that ``group`` read in all runs of :func:`catch_up_consumers`, with the reason of rejected ones.

    A run that stopped before it committed was repeated from the same start; of such
    runs the one that read furthest counts.
    """
    reads = spark.read.parquet(f"{landed_path}/reads").where(F.col("consumer_group") == group)
    kept = reads.groupBy("topic_partition", "start_offset").agg(F.max(F.struct("next_offset", "run")).alias("_read")).select("topic_partition", "start_offset", "_read.*")
    messages = spark.read.parquet(f"{landed_path}/messages").join(checked_broadcast(kept), ["run", "topic_partition"])
    return messages.where("topic_offset >= start_offset AND topic_offset < next_offset").drop("run", "start_offset", "next_offset")


LOADS_SCHEMA = T.StructType([T.StructField("delivery", T.DateType()), T.StructField("rows", T.LongType()), T.StructField("content", T.DecimalType(38, 0)),
                             T.StructField("load", T.StringType())])


def load_deliveries(spark: SparkSession, raw: DataFrame, table_path: str) -> DataFrame:
    """Load the monthly files in ``raw`` that are new or have changed, and report what each delivery changed.

    Clean flights go to ``<table>/flights``, by month of flight, delivery and load, so
    other months are not touched.  ``<table>/loads`` lists the load that counts for
    each delivery and is written last.  What a stopped run left is therefore not
    seen, and a delivery sent again takes the place of its earlier rows.  Rows from
    files that are no delivery go to ``<table>/set_aside``.

    Returns :func:`tarmac.operators.deliveries.delivery_report` over all deliveries loaded.
    """
    named = raw.withColumn("delivery", dv.delivery_month(F.col("SourceFile")))
    named.where("delivery IS NULL").drop("delivery").write.mode("overwrite").parquet(f"{table_path}/set_aside")
    loads, load = VersionedTable(f"{table_path}/loads", LOADS_SCHEMA), uuid.uuid4().hex
    known = loads.read(spark)
    sent = dv.fingerprints(named.where("delivery IS NOT NULL"))
    due = cut_lineage(sent.join(known, ["delivery", "rows", "content"], "left_anti").withColumn("load", F.lit(load)))
    if not due.isEmpty():
        fresh = cl.clean_flights(named.join(checked_broadcast(due.select("delivery", "load")), "delivery"), keep=("delivery", "load"))
        (fresh.withColumn("flight_month", F.trunc("FlightDate", "month"))
         .write.mode("append").partitionBy("flight_month", "delivery", "load").parquet(f"{table_path}/flights"))
        loads.commit(spark, known.join(due, "delivery", "left_anti").unionByName(due))
    return dv.delivery_report(loaded_flights(spark, table_path))


def loaded_flights(spark: SparkSession, table_path: str) -> DataFrame:
    """The flights of every delivery's latest load, with ``delivery`` and ``flight_month``."""
    fields = [*CORE_SCHEMA.fields, *(T.StructField(c, T.DateType()) for c in ("flight_month", "delivery")), T.StructField("load", T.StringType())]
    loads = VersionedTable(f"{table_path}/loads", LOADS_SCHEMA).read(spark).select("delivery", "load")
    return read_if_there(spark, f"{table_path}/flights", T.StructType(fields)).join(checked_broadcast(loads), ["delivery", "load"]).drop("load")


def learn_arrival_delay(flights: DataFrame, model_path: str, cut_off: str = "2009-01-01") -> None:
    """Learn from the flights before ``cut_off`` how late a departed flight arrives, and store the model."""
    fc.learned_model(flights.where(F.col("FlightDate") < F.lit(cut_off).cast("date"))).write.mode("overwrite").parquet(model_path)


def forecast_job(spark: SparkSession, flights: DataFrame, model_path: str, output_path: str, cut_off: str = "2009-01-01") -> DataFrame:
    """Forecast the arrival delay of every flight from ``cut_off`` on with the stored model.

    Writes ``<output>/forecasts``, which is returned, and ``<output>/errors``, the error
    beside that of a plain forecast.
    """
    later = flights.where(F.col("FlightDate") >= F.lit(cut_off).cast("date"))
    fc.forecast_arrivals(later, spark.read.parquet(model_path)).write.mode("overwrite").parquet(f"{output_path}/forecasts")
    done = spark.read.parquet(f"{output_path}/forecasts")
    fc.forecast_errors(done).write.mode("overwrite").parquet(f"{output_path}/errors")
    return done


def _topic_of(spec: str):
    """``kafka://host:port,host:port/topic``, with ``/partitions`` to resume at
    committed positions, or a folder of topic files."""
    if spec.startswith("kafka://"):
        servers, name, *partitions = spec[len("kafka://"):].split("/")
        return KafkaTopic(servers, name, int(partitions[0]) if partitions else None)
    return FolderTopic(spec)


def _store_of(spec: str, *names: str) -> KeyValueStore | DynamoStore:
    """A folder, or ``dynamodb://`` and for each of the tables ``names`` its table/key attribute/value attribute."""
    if not spec.startswith("dynamodb://"):
        return KeyValueStore(spec)
    parts = spec[len("dynamodb://"):].split("/")
    if len(parts) != 3 * len(names):
        raise ValueError(f"{spec} must name a table, its key and its value for each of {', '.join(names)}")
    return DynamoStore({name: DynamoTable(*parts[3 * i : 3 * i + 3]) for i, name in enumerate(names)})


def _stream_boards() -> dict:
    """Streaming jobs by command: the function, and what its list of codes is called."""
    from tarmac.streaming import jobs as sj

    return {"stream-carriers": (sj.stream_best_carriers, None), "stream-weekdays": (sj.stream_weekday_ranking, None),
            "stream-airports": (sj.stream_airport_popularity, None), "stream-trips": (sj.stream_itineraries, None),
            "stream-top-carriers": (sj.stream_top_carriers, "origins"),
            "stream-top-destinations": (sj.stream_top_destinations, "origins"),
            "stream-routes": (sj.stream_route_delay, "routes")}


def main(argv: list[str] | None = None) -> None:
    from tarmac.session import build_session, checkpoint_root
    from tarmac.streaming import jobs as sj

    boards = _stream_boards()
    parser = argparse.ArgumentParser(prog="python -m tarmac.plans.jobs")
    parser.add_argument("job", choices=[
        "clean", "clean-extended", "clean-files", "archives", "worst-carriers", "weekdays",
        "publish", "decode", "consume", "catch-up", "kv-weekdays", "kv-routes", "kv-sync", "answers", "audit", "load", "learn", "forecast", "live-boards", "ingest-stream",
        *boards])
    parser.add_argument("input", help="input table, folder or topic (folder or kafka://servers/topic)")
    parser.add_argument("output", help="output folder, report, topic, offset store, key-value store (folder or "
                                       "dynamodb://table/key/value), or a stream's work folder")
    parser.add_argument("--model", help="model stored by 'learn', for 'forecast'")
    parser.add_argument("--cut-off", default="2009-01-01", help="'learn' takes flights before this date, 'forecast' the others")
    parser.add_argument("--landed", help="folder for the messages that 'catch-up' decodes")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--group", default="store_writer", help="consumer group for 'consume'")
    parser.add_argument("--topic", help="topic to read for 'consume', 'catch-up' and 'audit'")
    parser.add_argument("--checkpoint", help="checkpoint folder for 'ingest-stream' and 'live-boards'")
    parser.add_argument("--codes", default="", help="origins (AAA,BBB) or routes (AAA-BBB,BBB-AAA) that a stream job lists")
    args = parser.parse_args(argv)
    kind = boards.get(args.job, (None, None))[1]
    if kind and not args.codes:
        parser.error(f"{args.job} needs --codes")
    spark = build_session("tarmac-" + args.job)
    if args.job == "clean":
        print(json.dumps(clean_flights_job(spark, args.input, args.output, args.format)))
    elif args.job == "clean-extended":
        clean_extended_job(spark, args.input, args.output, args.format)
    elif args.job == "clean-files":
        clean_monthly_files_job(spark, args.input, args.output).show(truncate=False)
    elif args.job == "archives":
        ingest_archives_job(spark, args.input, args.output)
    elif args.job == "worst-carriers":
        worst_carriers_report(spark, args.input, args.output)
    elif args.job == "weekdays":
        weekday_report(spark, args.input, args.output)
    elif args.job == "publish":
        publish_flights_job(spark, args.input, _topic_of(args.output))
    elif args.job == "decode":
        print(json.dumps(decode_job(spark, _topic_of(args.input), args.output)))
    elif args.job == "consume":
        rows = consume_job(spark, _topic_of(args.topic or args.input), OffsetStore(args.output), args.group)
        print(json.dumps({"consumed": rows.count()}))
    elif args.job in boards:
        codes = args.codes.split(",")
        listed = {kind: [tuple(c.split("-")) for c in codes] if kind == "routes" else codes} if kind else {}
        boards[args.job][0](spark, _topic_of(args.input), args.output, **listed).show(truncate=False)
    elif args.job == "kv-weekdays":
        export_weekday_delays(spark, read_flights(spark, args.input, args.format), _store_of(args.output, kv.WEEKDAY_TABLE)).show()
    elif args.job == "kv-routes":
        export_route_delays(spark, read_flights(spark, args.input, args.format), _store_of(args.output, kv.ROUTE_TABLE)).show()
    elif args.job == "kv-sync":
        log = sync_delays(spark, read_flights(spark, args.input, args.format), _store_of(args.output, kv.WEEKDAY_TABLE, kv.ROUTE_TABLE))
        log.groupBy("table_name", "action").count().show()
    elif args.job == "load":
        load_deliveries(spark, _read_raw(spark, args.input, args.format), args.output).orderBy("delivery", "flight_month").show(1000)
    elif args.job == "learn":
        learn_arrival_delay(read_flights(spark, args.input, args.format), args.output, args.cut_off)
    elif args.job == "forecast":
        forecast_job(spark, read_flights(spark, args.input, args.format), args.model, args.output, args.cut_off)
        spark.read.parquet(f"{args.output}/errors").show()
    elif args.job == "audit":
        found = audit_published_flights(spark, read_flights(spark, args.input, args.format), _topic_of(args.topic or ""), args.output)
        found.groupBy().sum("sent", "received", "lost", "surplus").show()
    elif args.job == "live-boards":
        sj.live_boards(spark, _topic_of(args.input), args.output, args.checkpoint or f"{args.output}/checkpoints")
    elif args.job == "answers":
        answer_from_archives(spark, archives.parsed_folder(spark, args.input), args.output).show(truncate=False)
    elif args.job == "catch-up":
        catch_up_consumers(spark, _topic_of(args.topic or args.input), OffsetStore(args.output), args.landed or f"{args.output}/landed").show(1000, truncate=False)
    else:
        checkpoint = args.checkpoint or f"{checkpoint_root(spark)}/ingest-{os.path.basename(args.output)}"
        landed = sj.stream_ingest_messages(spark, _topic_of(args.input), args.output, checkpoint)
        print(json.dumps({"landed": landed.count()}))


if __name__ == "__main__":
    main()
