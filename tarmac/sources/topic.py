"""The flight topic: where flight messages are read from and published to.

A topic exposes records as (topic_partition, topic_offset, ingest_time,
value), the shape of a Kafka record after renaming.  ``FolderTopic`` keeps the
records as Parquet files in a folder (or one file), which is also how a topic
is archived and how it is exercised without a broker; ``KafkaTopic`` reads and
writes a live topic through Spark's Kafka connector, which must be on the
class path.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schema import TOPIC_SCHEMA
from tarmac.sources.tables import read_if_there

TOPIC_COLUMNS = ["topic_partition", "topic_offset", "ingest_time", "value"]


@dataclass
class FolderTopic:
    """Records stored as Parquet under ``path`` (a folder, or a single file)."""

    path: str
    partitions: int = 8

    def _location(self, spark: SparkSession) -> tuple[str, str | None]:
        """(folder to stream from, file-name filter) for a folder or a single file.

        Spark's listing of the path decides: a single file lists as itself,
        while a folder (even one named ``*.parquet``) lists the files inside.
        """
        files = read_if_there(spark, self.path, TOPIC_SCHEMA).inputFiles()
        name = self.path.rstrip("/").rsplit("/", 1)[-1]
        if len(files) == 1 and files[0].rstrip("/").rsplit("/", 1)[-1] == name:
            folder = self.path.rstrip("/")[: -len(name)].rstrip("/") or "."
            return folder, name
        return self.path, None

    def read(self, spark: SparkSession, starts: dict[int, int] | None = None) -> DataFrame:
        """All stored records; a filter on their offsets reaches the scan, so ``starts`` is not needed."""
        return spark.read.schema(TOPIC_SCHEMA).parquet(self.path).select(*TOPIC_COLUMNS)

    def read_stream(self, spark: SparkSession, limit_per_trigger: int | None = None) -> DataFrame:
        """The records as a stream, from the earliest file onward; at most
        ``limit_per_trigger`` files per micro-batch."""
        folder, pattern = self._location(spark)
        reader = spark.readStream.schema(TOPIC_SCHEMA)
        if pattern:
            reader = reader.option("pathGlobFilter", pattern)
        if limit_per_trigger:
            reader = reader.option("maxFilesPerTrigger", limit_per_trigger)
        return reader.parquet(folder).select(*TOPIC_COLUMNS)

    def partition_ids(self, spark: SparkSession) -> DataFrame:
        """The partitions that have messages (topic_partition)."""
        return self.read(spark).select("topic_partition").distinct()

    def append(self, spark: SparkSession, values: DataFrame) -> None:
        """Append messages (a ``value`` column) as new records.

        A message goes to partition ``spark_partition_id % partitions`` of the
        writing job; offsets continue after the highest offset already stored
        and rise in writing order within a partition.
        """
        top = read_if_there(spark, self.path, TOPIC_SCHEMA).agg(F.max("topic_offset")).first()[0]
        base = -1 if top is None else int(top)
        records = values.select(
            (F.spark_partition_id() % self.partitions).cast("int").alias("topic_partition"),
            (F.lit(base + 1) + F.monotonically_increasing_id()).cast("bigint").alias("topic_offset"),
            F.current_timestamp().alias("ingest_time"),
            F.col("value").cast("binary").alias("value"),
        )
        records.write.mode("append").parquet(self.path)


@dataclass
class KafkaTopic:
    """A live Kafka topic (needs the spark-sql-kafka connector).

    ``partitions`` is the topic's number of partitions.  Kafka takes start
    positions only for all of them at once, so without it a read begins at the
    earliest message.
    """

    bootstrap_servers: str
    topic: str
    partitions: int | None = None
    options: dict[str, str] = field(default_factory=dict)

    def _reader_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, "subscribe": self.topic,
                **self.options}

    @staticmethod
    def _rename(df: DataFrame) -> DataFrame:
        return df.select(F.col("partition").alias("topic_partition"),
                         F.col("offset").alias("topic_offset"),
                         F.col("timestamp").alias("ingest_time"), "value")

    def starting_offsets(self, starts: dict[int, int] | None) -> str:
        """``starts`` as Kafka's option; a partition without one (-2) begins at its earliest message."""
        if not starts or not self.partitions:
            return "earliest"
        return json.dumps({self.topic: {str(p): starts.get(p, -2) for p in range(self.partitions)}})

    def read(self, spark: SparkSession, starts: dict[int, int] | None = None) -> DataFrame:
        """The records from ``starts`` (partition to offset) up to now; maybe earlier ones too."""
        df = (spark.read.format("kafka").options(**self._reader_options())
              .option("startingOffsets", self.starting_offsets(starts)).option("endingOffsets", "latest").load())
        return self._rename(df)

    def read_stream(self, spark: SparkSession, limit_per_trigger: int | None = None) -> DataFrame:
        """The topic as a stream from the earliest offset; at most
        ``limit_per_trigger`` offsets per micro-batch."""
        reader = (spark.readStream.format("kafka").options(**self._reader_options())
                  .option("startingOffsets", "earliest"))
        if limit_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", limit_per_trigger)
        return self._rename(reader.load())

    def partition_ids(self, spark: SparkSession) -> DataFrame:
        """The topic's partitions (topic_partition); without their number, those found by reading all messages."""
        if self.partitions:
            return spark.range(self.partitions).select(F.col("id").cast("int").alias("topic_partition"))
        return self.read(spark).select("topic_partition").distinct()

    def append(self, spark: SparkSession, values: DataFrame) -> None:
        """Send each row as one unkeyed message."""
        (values.select(F.col("value").cast("binary").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
         .option("topic", self.topic).options(**self.options).save())
