"""The flight questions over a folder of stored tables.

Each function reads what it needs from ``root`` (``<root>/<table>.parquet``),
applies the operators of :mod:`tarmac.operators` and returns the answer as a
DataFrame.  Batch questions stay lazy; questions that publish, export or
stream run their job in a new folder under the session's checkpoint folder
and return what the job left there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import airports as ap
from tarmac.operators import cleaning as cl
from tarmac.operators import delays as dl
from tarmac.operators import distribution as ds
from tarmac.operators import itineraries as it
from tarmac.operators import messages as msg
from tarmac.plans import jobs
from tarmac.session import cut_lineage, scratch_folder
from tarmac.sources import archives, csv_text
from tarmac.sources.stores import KeyValueStore, OffsetStore
from tarmac.sources.tables import read_table, table_path
from tarmac.sources.topic import FolderTopic
from tarmac.streaming import jobs as sj

# The listed-origin and listed-route questions list this many of the busiest ones.
LISTED = 6


def flights(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned flights of ``ontime_raw``."""
    return cl.clean_flights(read_table(spark, root, "ontime_raw"))


def busiest_origins(flights_df: DataFrame, n: int = LISTED) -> list[str]:
    """The ``n`` origins with most departures (ties by code); ``n`` codes at most
    reach the driver."""
    top = (flights_df.groupBy("Origin").count()
           .orderBy(F.col("count").desc(), F.col("Origin").asc()).limit(n))
    return [r["Origin"] for r in top.collect()]


def busiest_routes(flights_df: DataFrame, n: int = LISTED) -> list[tuple[str, str]]:
    """The ``n`` busiest directed routes and their reverses (which may be unflown)."""
    top = (flights_df.groupBy("Origin", "Dest").count()
           .orderBy(F.col("count").desc(), F.col("Origin").asc(), F.col("Dest").asc()).limit(n))
    pairs = [(r["Origin"], r["Dest"]) for r in top.collect()]
    return pairs + [(d, o) for o, d in pairs]


def clean_flights(spark: SparkSession, root: str) -> DataFrame:
    """Completed flights (neither cancelled nor diverted) with all twelve core columns
    present, typed; repeated raw rows stay."""
    return flights(spark, root)


def clean_flights_extended(spark: SparkSession, root: str) -> DataFrame:
    """Completed flights in the 17-column extended profile: calendar parts, airline id and
    delays floored at zero."""
    return cl.clean_flights_extended(read_table(spark, root, "ontime_raw"))


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per source file: rows read, rows left after dropping cancelled and diverted flights,
    rows left after dropping incomplete ones."""
    return cl.cleaning_funnel(read_table(spark, root, "ontime_raw"))


def monthly_carrier_report(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier and month: flights scheduled, cancelled, diverted and clean, mean arrival
    delay and its change from the month before."""
    return cl.monthly_carrier_report(read_table(spark, root, "ontime_raw"))


def best_carriers(spark: SparkSession, root: str) -> DataFrame:
    """The ten carriers with the lowest mean arrival delay, numbered, ties by carrier code."""
    return dl.best_carriers(flights(spark, root), 10)


def worst_carriers(spark: SparkSession, root: str) -> DataFrame:
    """Every carrier from the highest to the lowest mean arrival delay, numbered (the
    report of the worst carriers)."""
    return dl.worst_carriers(flights(spark, root))


def weekday_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays, as stored, from the lowest to the highest mean arrival delay."""
    return dl.weekday_ranking(flights(spark, root))


def origin_carrier_delay(spark: SparkSession, root: str) -> DataFrame:
    """Mean departure delay of every carrier at every origin airport."""
    return dl.origin_carrier_delay(flights(spark, root))


def route_departure_delay(spark: SparkSession, root: str) -> DataFrame:
    """Mean departure delay of every directed route."""
    return dl.route_departure_delay(flights(spark, root))


def route_arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    """Mean arrival delay of every directed route."""
    return dl.route_arrival_delay(flights(spark, root))


def late_aircraft_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per airport and carrier, the departure delay that aircraft brought along from their
    previous flight."""
    return dl.late_aircraft_delay(cl.clean_flights(read_table(spark, root, "ontime_raw"), keep=("TailNum",)))


def top_carriers_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Each origin's best ten carriers by mean departure delay, equal means sharing a rank."""
    return dl.top_carriers_by_origin(flights(spark, root), 10)


def top_destinations_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Each origin's best ten destinations by mean departure delay, equal means sharing a
    rank."""
    return dl.top_destinations_by_origin(flights(spark, root), 10)


def top_carriers_listed_origins(spark: SparkSession, root: str) -> DataFrame:
    """The best-ten carriers of the six busiest origins."""
    f = flights(spark, root)
    return dl.top_carriers_listed_origins(f, busiest_origins(f), 10)


def top_destinations_listed_origins(spark: SparkSession, root: str) -> DataFrame:
    """The best-ten destinations of the six busiest origins."""
    f = flights(spark, root)
    return dl.top_destinations_listed_origins(f, busiest_origins(f), 10)


def selected_routes(spark: SparkSession, root: str) -> DataFrame:
    """Mean arrival delay of the listed routes that were flown: the six busiest and
    their reverses."""
    f = flights(spark, root)
    return dl.selected_routes(spark, f, busiest_routes(f))


def route_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct directed routes flown."""
    return dl.route_count(flights(spark, root))


def approx_route_count(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct directed routes, with fixed memory per task."""
    return dl.approx_route_count(flights(spark, root))


def approx_arrival_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile arrival delay per carrier, with bounded
    memory."""
    return dl.approx_arrival_delay_quantiles(flights(spark, root))


def airport_movements(spark: SparkSession, root: str) -> DataFrame:
    """Departures and arrivals per airport, one row per airport and direction."""
    return ap.airport_movements(flights(spark, root))


def airport_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Departures plus arrivals per airport: the input of the distribution analysis."""
    return ap.airport_popularity(flights(spark, root))


def popularity_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Airports from the busiest to the quietest, numbered."""
    return ap.popularity_ranking(ap.airport_popularity(flights(spark, root)), descending=True)


def approx_popular_airports(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest airports with their movements."""
    return ap.popular_airports(ap.airport_popularity(flights(spark, root)), 10)


def _trip_flights(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned flights of the trip year."""
    return cl.clean_flights(it.recorded_in_year(read_table(spark, root, "ontime_raw"), 2008))


def best_legs(spark: SparkSession, root: str) -> DataFrame:
    """Per half-day, route and date of the trip year, the least-delayed flights
    (ties kept): the candidates for two-leg trips."""
    return it.best_legs(_trip_flights(spark, root), 2008)


def min_leg_delay(spark: SparkSession, root: str) -> DataFrame:
    """Lowest arrival delay per half-day, route and date of the trip year."""
    return it.min_leg_delay(_trip_flights(spark, root), 2008)


def itineraries(spark: SparkSession, root: str) -> DataFrame:
    """All best two-leg trips X -> Y -> Z of the trip year: a morning leg, then an
    afternoon leg two days later."""
    return it.itineraries(_trip_flights(spark, root), 2008)


def find_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips answering each look-up request by origin, connection, destination and
    first-leg date."""
    return it.find_trips(_trip_flights(spark, root), read_table(spark, root, "trip_requests"), 2008)


def find_by_flights(spark: SparkSession, root: str) -> DataFrame:
    """Trips answering each look-up request by first flight and departure, and second
    flight when given."""
    return it.find_by_flights(_trip_flights(spark, root), read_table(spark, root, "trip_requests"), 2008)


def _popularity(spark: SparkSession, root: str) -> DataFrame:
    """Airport popularity of the cleaned flights."""
    return ap.airport_popularity(flights(spark, root))


def _popularity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct popularity values with their multiplicity, computed once and
    checkpointed: every distribution question reads them several times (for
    counts, extremes and fitted parameters), and they are one row per value."""
    return cut_lineage(ds.value_counts(_popularity(spark, root), "Movements"))


def empirical_ccdf(spark: SparkSession, root: str) -> DataFrame:
    """Empirical complementary CDF of airport popularity, largest first."""
    return ds.empirical_ccdf_of_counts(_popularity_counts(spark, root), "Movements")


def loglog_ccdf(spark: SparkSession, root: str) -> DataFrame:
    """Log-log coordinates of the popularity CCDF, as plotted."""
    return ds.loglog_ccdf_of_counts(_popularity_counts(spark, root), "Movements")


def kernel_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of airport popularity on 300 even grid points."""
    return ds.kernel_density_of_counts(_popularity_counts(spark, root), 300)


def fit_lognormal(spark: SparkSession, root: str) -> DataFrame:
    """Maximum-likelihood log-normal fit of airport popularity, location zero."""
    return ds.fit_lognormal_of_counts(_popularity_counts(spark, root))


def fit_lognormal_free_loc(spark: SparkSession, root: str) -> DataFrame:
    """Log-normal fit of airport popularity with the location that has the largest product of spacings."""
    return ds.fit_lognormal_free_loc_of_counts(_popularity_counts(spark, root))


def fit_power_function(spark: SparkSession, root: str) -> DataFrame:
    """Maximum-likelihood bounded power-function fit of airport popularity, location zero."""
    return ds.fit_power_function_of_counts(_popularity_counts(spark, root))


def fit_power_function_free_loc(spark: SparkSession, root: str) -> DataFrame:
    """Power-function fit of airport popularity with the location that has the
    largest product of spacings."""
    return ds.fit_power_function_free_loc_of_counts(_popularity_counts(spark, root))


def fitted_ccdf(spark: SparkSession, root: str) -> DataFrame:
    """Empirical CCDF of popularity beside the fitted log-normal and power-function
    survival values."""
    return ds.fitted_ccdf_of_counts(_popularity_counts(spark, root), "Movements")


def lognormal_ccdf(spark: SparkSession, root: str) -> DataFrame:
    """Survival of a fixed log-normal (shape 0.954) at each airport's popularity."""
    return ds.lognormal_ccdf(_popularity(spark, root), "Movements", "Airport", 0.954)


def fit_pareto_tail(spark: SparkSession, root: str) -> DataFrame:
    """Power-law tail of popularity whose cut-off minimises the Kolmogorov-Smirnov
    distance."""
    return ds.fit_pareto_tail_of_counts(_popularity_counts(spark, root))


def pareto_tail_ccdf(spark: SparkSession, root: str) -> DataFrame:
    """Empirical and fitted CCDF of the chosen power-law tail."""
    return ds.pareto_tail_ccdf_of_counts(_popularity_counts(spark, root), "Movements")


def _delay_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct arrival delays with their flight counts, checkpointed; their
    number is bounded by the range of delay minutes, not by the flights."""
    return cut_lineage(ds.value_counts(flights(spark, root), "ArrDelay"))


def arrival_delay_ccdf(spark: SparkSession, root: str) -> DataFrame:
    """Share of flights with a larger arrival delay, per distinct delay."""
    return ds.value_ccdf_of_counts(_delay_counts(spark, root), "ArrDelay")


def arrival_delay_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of arrival delay on 300 even grid points."""
    return ds.kernel_density_of_counts(_delay_counts(spark, root), 300)


def read_monthly_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed flight records of the raw monthly CSV files, each parsed by its own header;
    torn lines rejected."""
    return csv_text.read_monthly_csv(read_table(spark, root, "csv_lines"))[0]


def audit_field_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per raw file: the header's field count against the field counts of its data lines."""
    return csv_text.audit_field_counts(read_table(spark, root, "csv_lines"))


def audit_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per raw CSV file: each header column with its position, a sample value and whether
    cleaning keeps it."""
    return csv_text.audit_columns(read_table(spark, root, "csv_lines"))


def clean_monthly_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw monthly CSV files cleaned file by file and combined into one flight dataset with
    the source file."""
    records, _ = csv_text.read_monthly_csv(read_table(spark, root, "csv_lines"))
    return cl.clean_flights(records, keep=("file_path",))


def ingest_archives(spark: SparkSession, root: str) -> DataFrame:
    """Typed flight records of every CSV member of every ZIP archive, read without
    extracting to disk."""
    return archives.archive_records(read_table(spark, root, "archive_blobs"))


# As above, for the streaming questions.
STREAM_LISTED = 5


def _messages(spark: SparkSession, root: str) -> DataFrame:
    """The flight topic as stored."""
    return read_table(spark, root, "flight_messages")


def _topic(root: str) -> FolderTopic:
    """The stored flight topic, readable as a stream."""
    return FolderTopic(table_path(root, "flight_messages"))


def _accepted(spark: SparkSession, root: str) -> DataFrame:
    """Accepted messages of the stored topic, decoded in batch."""
    return msg.decode_flight_messages(_messages(spark, root))


def decode_flight_messages(spark: SparkSession, root: str) -> DataFrame:
    """Accepted flight messages as typed flight rows with their topic position."""
    return msg.decode_flight_messages(_messages(spark, root))


def message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Flight messages that cannot be decoded, with the reason."""
    return msg.message_rejects(_messages(spark, root))


def rebase_year(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned flights with their dates moved into 2008, keeping the stored weekday, as the
    message producer sends them."""
    return msg.rebase_year(flights(spark, root), 2008)


def publish_flights(spark: SparkSession, root: str) -> DataFrame:
    """Publish the cleaned flights to a new topic folder and decode what was sent."""
    topic = FolderTopic(scratch_folder(spark, "publish") + "/topic")
    topic.append(spark, msg.encode_flights(flights(spark, root), 2008))
    return msg.wire_values(topic.read(spark))


def consume_from_offsets(spark: SparkSession, root: str) -> DataFrame:
    """What consumer group ``store_writer`` reads next, from its committed positions."""
    offsets = OffsetStore(scratch_folder(spark, "offsets"))
    offsets.load(spark, read_table(spark, root, "topic_offsets"))
    return jobs.consume_job(spark, _topic(root), offsets, "store_writer")


def _store(spark: SparkSession, root: str) -> KeyValueStore:
    """A new key-value store loaded with the stored items."""
    store = KeyValueStore(scratch_folder(spark, "store"))
    store.load(spark, read_table(spark, root, "store_items"))
    return store


def kv_weekday_export(spark: SparkSession, root: str) -> DataFrame:
    """Upserts every weekday's mean arrival delay into a copy of the stored
    key-value store; returns the weekday table after, with what this run wrote."""
    return jobs.export_weekday_delays(spark, flights(spark, root), _store(spark, root))


def kv_route_export(spark: SparkSession, root: str) -> DataFrame:
    """Upserts every route's mean arrival delay into a copy of the stored
    key-value store; returns the route table after, with what this run wrote."""
    return jobs.export_route_delays(spark, flights(spark, root), _store(spark, root))


def sync_remote_store(spark: SparkSession, root: str) -> DataFrame:
    """Brings a copy of the stored key-value store up to date with the mean delays of weekdays
    and routes; returns what was done for each key."""
    return jobs.sync_delays(spark, flights(spark, root), _store(spark, root))


def catch_up_consumers(spark: SparkSession, root: str) -> DataFrame:
    """Lets every consumer group read the topic from its committed positions to the end;
    returns what each read in each partition and where it stopped."""
    offsets = OffsetStore(scratch_folder(spark, "offsets"))
    offsets.load(spark, read_table(spark, root, "topic_offsets"))
    return jobs.catch_up_consumers(spark, _topic(root), offsets, scratch_folder(spark, "landed"))


def load_monthly_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Loads every monthly file into a new flight table; returns what each delivery changed."""
    return jobs.load_deliveries(spark, read_table(spark, root, "ontime_raw"), scratch_folder(spark, "deliveries"))


def forecast_arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    """Learns from the flights before 2009 how late a departed flight arrives, and forecasts the later ones."""
    work = scratch_folder(spark, "forecast")
    jobs.learn_arrival_delay(flights(spark, root), f"{work}/model")
    done = jobs.forecast_job(spark, flights(spark, root), f"{work}/model", work)
    return done.select("FlightDate", "UniqueCarrier", "FlightNum", "Origin", "Dest", "CRSDepTime", "ArrDelay", "forecast")


def audit_published_flights(spark: SparkSession, root: str) -> DataFrame:
    """Per date and carrier, the cleaned flights sent, received on the topic, lost and surplus."""
    return jobs.audit_published_flights(spark, flights(spark, root), _topic(root), scratch_folder(spark, "audit"))


def answers_from_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every delay ranking and the airports' popularity, computed from the ZIP archives."""
    return jobs.answer_from_archives(spark, archives.parsed_archives(read_table(spark, root, "archive_blobs")), scratch_folder(spark, "answers"))


def _stream_origins(spark: SparkSession, root: str) -> list[str]:
    """The busiest origins of the topic."""
    return busiest_origins(_accepted(spark, root), STREAM_LISTED)


def _stream_routes(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """The busiest routes of the topic with their reverses."""
    return busiest_routes(_accepted(spark, root), STREAM_LISTED)


def stream_best_carriers(spark: SparkSession, root: str) -> DataFrame:
    """Running ten carriers with the lowest mean arrival delay over the flight topic."""
    return sj.stream_best_carriers(spark, _topic(root), scratch_folder(spark, "best-carriers"), 10)


def stream_weekday_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Running ranking of weekdays (as sent) by mean arrival delay over the flight topic."""
    return sj.stream_weekday_ranking(spark, _topic(root), scratch_folder(spark, "weekdays"))


def stream_top_carriers(spark: SparkSession, root: str) -> DataFrame:
    """Running best ten carriers by mean departure delay at the five busiest
    origins."""
    return sj.stream_top_carriers(spark, _topic(root), scratch_folder(spark, "top-carriers"),
                                  _stream_origins(spark, root), 10)


def stream_top_destinations(spark: SparkSession, root: str) -> DataFrame:
    """Running best ten destinations by mean departure delay from the listed origins."""
    return sj.stream_top_destinations(spark, _topic(root), scratch_folder(spark, "top-destinations"),
                                      _stream_origins(spark, root), 10)


def stream_route_delay(spark: SparkSession, root: str) -> DataFrame:
    """Running mean arrival delay of the five busiest routes and their
    reverses."""
    return sj.stream_route_delay(spark, _topic(root), scratch_folder(spark, "route-delay"),
                                 _stream_routes(spark, root))


def stream_airport_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Running departures plus arrivals per airport over the flight topic."""
    return sj.stream_airport_popularity(spark, _topic(root), scratch_folder(spark, "popularity"))


def stream_route_count(spark: SparkSession, root: str) -> DataFrame:
    """Running number of distinct directed routes on the flight topic."""
    return sj.stream_route_count(spark, _topic(root), scratch_folder(spark, "route-count"))


def stream_kv_origin_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Keeps the store's origin-carrier table equal to each listed origin's running best
    ten carriers; returns the table after."""
    return sj.stream_kv_origin_carrier(spark, _topic(root), scratch_folder(spark, "kv-stream"),
                                       _store(spark, root), _stream_origins(spark, root), 10)


def stream_itineraries(spark: SparkSession, root: str) -> DataFrame:
    """Best two-leg trips over the whole topic, including trips whose legs arrive in
    different micro-batches."""
    return sj.stream_itineraries(spark, _topic(root), scratch_folder(spark, "itineraries"), 2008)


def stream_find_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trip look-up requests by origin, connection, destination and first date,
    answered over the best legs kept by the streaming trip job."""
    return sj.stream_find_trips(spark, _topic(root), scratch_folder(spark, "stream-trips"),
                                read_table(spark, root, "trip_requests"), 2008)


def stream_find_by_flights(spark: SparkSession, root: str) -> DataFrame:
    """Trip look-up requests by flights, answered over the best legs kept by the
    streaming trip job."""
    return sj.stream_find_by_flights(spark, _topic(root), scratch_folder(spark, "stream-flights"),
                                     read_table(spark, root, "trip_requests"), 2008)


def stream_itineraries_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Best two-leg trips found inside each micro-batch on its own, with the batch id."""
    return sj.stream_itineraries_per_batch(spark, _topic(root), scratch_folder(spark, "trips-batch"),
                                           2008)


def stream_ingest_messages(spark: SparkSession, root: str) -> DataFrame:
    """Lands accepted messages exactly once in a flight table partitioned by year; returns
    the landed rows."""
    work = scratch_folder(spark, "ingest")
    return sj.stream_ingest_messages(spark, _topic(root), f"{work}/flights", f"{work}/checkpoints",
                                     f"{work}/rejects")


def live_boards(spark: SparkSession, root: str) -> DataFrame:
    """All delay boards as they stood after each day on which messages arrived."""
    work = scratch_folder(spark, "boards")

    def run(topic: FolderTopic) -> DataFrame:
        return sj.live_boards(spark, topic, f"{work}/output", f"{work}/checkpoints", 10)

    return sj.replay_by_day(spark, _topic(root), f"{work}/topic", run)
