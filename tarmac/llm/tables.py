"""Reading input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import checkpoint_root


_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    Later steps start from that copy, so they neither repeat the work nor lose
    it with an executor.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{purpose}-{uuid.uuid4().hex}"
    written = _written.get()
    if written is not None:
        written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(make: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Write the table that ``make`` returns, then remove those that ``saved`` wrote on the way to it."""
    on_the_way: list[str] = []
    outer = _written.set(on_the_way)
    try:
        plan = make()
    finally:
        _written.reset(outer)
    result = saved(plan, purpose)
    spark = result.sparkSession
    for path in on_the_way:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
    return result
