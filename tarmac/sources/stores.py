"""Small mutable tables kept as versions, and the remote key-value store.

Committed consumer positions and the key-value store's items change a little
on every run.  ``VersionedTable`` writes each new state to a folder of its own and
then names that folder in a list of versions.  A write that stops half way is
never listed, so readers keep the last complete state.  ``KeyValueStore`` upserts
and deletes items this way.  ``DynamoStore`` reads and writes the same items in
DynamoDB from the executors, one client per partition.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.schema import OFFSETS_SCHEMA, STORE_SCHEMA
from tarmac.session import cut_lineage
from tarmac.sources.tables import read_if_there

VERSIONS_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("folder", T.StringType())])


@dataclass
class VersionedTable:
    """A table with one writer at a time, under ``path``: states in ``states/<folder>``, their list in ``versions``."""

    path: str
    schema: T.StructType

    def latest(self, spark: SparkSession) -> T.Row | None:
        """The last complete version: its number and folder."""
        return read_if_there(spark, f"{self.path}/versions", VERSIONS_SCHEMA).orderBy(F.col("version").desc()).first()

    def read(self, spark: SparkSession, required: bool = False) -> DataFrame:
        """The current state; before the first commit no rows, or an error if it is ``required``."""
        latest = self.latest(spark)
        if latest is None:
            if required:
                raise FileNotFoundError(f"nothing was stored under {self.path} yet")
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/states/{latest.folder}")

    def commit(self, spark: SparkSession, state: DataFrame) -> int:
        """Write ``state`` as the next version and return its number."""
        latest, folder = self.latest(spark), uuid.uuid4().hex
        version = latest.version + 1 if latest else 1
        state.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.parquet(f"{self.path}/states/{folder}")
        listed = spark.range(1).select(F.lit(version).cast("long").alias("version"), F.lit(folder).alias("folder"))
        listed.write.mode("append").parquet(f"{self.path}/versions")
        return version


class KeyValueStore:
    """Items (table_name, item_key, key_type, item_value, value_type, updated_at),
    one per table and key."""

    def __init__(self, path: str):
        self.table = VersionedTable(path, STORE_SCHEMA)

    def read(self, spark: SparkSession, required: bool = False) -> DataFrame:
        return self.table.read(spark, required)

    def load(self, spark: SparkSession, items: DataFrame) -> None:
        """Replace the whole store with ``items``."""
        self.table.commit(spark, items)

    def apply(self, spark: SparkSession, upserts: DataFrame, deletes: DataFrame | None = None) -> None:
        """Upsert ``upserts`` (same columns as the store) and remove the
        (table_name, item_key) pairs of ``deletes``; everything else stays.
        Keys are compared exactly, so differently cased keys are other keys."""
        current = self.read(spark)
        keys = ["table_name", "item_key"]
        kept = current.join(upserts.select(*keys), keys, "left_anti")
        if deletes is not None:
            kept = kept.join(deletes.select(*keys), keys, "left_anti")
        state = kept.unionByName(upserts.select(*[f.name for f in STORE_SCHEMA.fields]))
        self.table.commit(spark, state)

    def send(self, items: DataFrame) -> DataFrame:
        """Upsert ``items``; returns those that were not accepted, here none."""
        self.apply(items.sparkSession, items)
        return items.limit(0)


class OffsetStore:
    """Committed consumer positions, one row per group and partition."""

    def __init__(self, path: str):
        self.table = VersionedTable(path, OFFSETS_SCHEMA)

    def read(self, spark: SparkSession, required: bool = False) -> DataFrame:
        return self.table.read(spark, required)

    def load(self, spark: SparkSession, offsets: DataFrame) -> None:
        self.table.commit(spark, offsets)

    def commit(self, spark: SparkSession, positions: DataFrame) -> None:
        keys = ["consumer_group", "topic_partition"]
        kept = self.read(spark).join(positions.select(*keys), keys, "left_anti")
        self.table.commit(spark, kept.unionByName(positions))


def dynamo_table(name: str, region: str | None):
    """The DynamoDB table ``name`` (needs boto3 on the executors)."""
    import boto3

    return boto3.resource("dynamodb", region_name=region).Table(name)


@dataclass(frozen=True)
class DynamoTable:
    """A DynamoDB table and the names of its key and value attributes."""

    name: str
    key: str
    value: str


#: DynamoDB takes this many items in one request.
REQUEST_ITEMS = 25


@dataclass
class DynamoStore:
    """Items in DynamoDB.  ``tables`` maps each ``table_name`` of the items to its DynamoDB table.

    ``key_type`` and ``value_type`` of an item are the DynamoDB types (``S`` or ``N``).
    Tables are read in ``segments`` parallel parts.
    """

    tables: dict[str, DynamoTable]
    region: str | None = None
    segments: int = 8
    connect: Callable = dynamo_table

    def read(self, spark: SparkSession, required: bool = True) -> DataFrame:
        """Every item of the tables; any failure to read one is raised."""
        tables, region, segments, connect = self.tables, self.region, self.segments, self.connect

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for name, segment in zip(batch["table_name"], batch["segment"]):
                    at, place = tables[name], {}
                    table = connect(at.name, region)
                    while place is not None:
                        page = table.scan(Segment=int(segment), TotalSegments=segments, **place)
                        rows = [(name, *_plain(i[at.key]), *_plain(i.get(at.value))) for i in page["Items"]]
                        yield pd.DataFrame(rows, columns=["table_name", "item_key", "key_type", "item_value", "value_type"])
                        place = {"ExclusiveStartKey": page["LastEvaluatedKey"]} if page.get("LastEvaluatedKey") else None

        parts = spark.createDataFrame([(n, s) for n in tables for s in range(segments)], "table_name string, segment int")
        found = parts.repartition(len(tables) * segments).mapInPandas(scan, "table_name string, item_key string, key_type string, item_value string, value_type string")
        return found.withColumn("updated_at", F.lit(None).cast("timestamp"))

    def send(self, items: DataFrame, delete: bool = False) -> DataFrame:
        """Write ``items`` (or ``delete`` them); returns those that DynamoDB did not accept, as it does when it is busy."""
        tables, region, connect = self.tables, self.region, self.connect

        def request(at: DynamoTable, item: tuple) -> dict:
            key = {at.key: _typed(item.item_key, item.key_type)}
            return {"DeleteRequest": {"Key": key}} if delete else {"PutRequest": {"Item": {**key, at.value: _typed(item.item_value, item.value_type)}}}

        def refused_key(at: DynamoTable, left: dict) -> str:
            return _plain((left["DeleteRequest"]["Key"] if delete else left["PutRequest"]["Item"])[at.key])[0]

        def put(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for name, group in batch.groupby("table_name"):
                    at = tables[name]
                    client = connect(at.name, region).meta.client
                    for start in range(0, len(group), REQUEST_ITEMS):
                        part = group[start : start + REQUEST_ITEMS]
                        requests = {at.name: [request(at, item) for item in part.itertuples()]}
                        left = client.batch_write_item(RequestItems=requests).get("UnprocessedItems", {}).get(at.name, [])
                        yield part[part["item_key"].isin({refused_key(at, r) for r in left})]

        # The copy runs every request once, whatever the caller does with the result.
        return cut_lineage(items.mapInPandas(put, items.schema))

    def apply(self, spark: SparkSession, upserts: DataFrame, deletes: DataFrame | None = None) -> None:
        """Upsert ``upserts`` and remove the items in ``deletes``; everything else stays."""
        send_all(self, upserts)
        if deletes is not None:
            send_all(self, deletes, delete=True)


def send_all(store, items: DataFrame, attempts: int = 8, wait: float = 1.0, **how) -> None:
    """Send ``items`` to ``store``, and again what it did not accept, waiting twice as long each time."""
    for attempt in range(attempts):
        items = store.send(items, **how)
        left = items.count()
        if not left:
            return
        if attempt + 1 < attempts:
            time.sleep(wait * 2**attempt)
    raise RuntimeError(f"the store did not accept {left} items in {attempts} attempts")


def _typed(text: str, kind: str):
    """DynamoDB number attributes are sent as ``Decimal``; strings as they are."""
    from decimal import Decimal

    return Decimal(text) if kind == "N" else text


def _plain(value) -> tuple[str | None, str]:
    """An attribute as text and its DynamoDB type."""
    if value is None or isinstance(value, str):
        return value, "S"
    return str(value), "N"
