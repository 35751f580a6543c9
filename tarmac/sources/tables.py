"""Stored tables, one Parquet dataset per name under a root folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.schema import CORE_NAMES, CORE_SCHEMA


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_flights(spark: SparkSession, uri: str, fmt: str = "parquet", cache: bool = False) -> DataFrame:
    """Cleaned flights stored as Parquet (any partitioning) or as CSV with a
    header, read with the fixed typed schema.  ``cache`` keeps them in memory
    for several questions over the same flights."""
    if fmt == "csv":
        df = (spark.read.schema(CORE_SCHEMA).option("header", "true")
              .option("enforceSchema", "false").csv(uri))
    else:
        df = spark.read.format(fmt).load(uri).select(*CORE_NAMES)
    return df.cache() if cache else df


def write_flights(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write cleaned flights: Parquet partitioned by flight year, or CSV files
    each with one header line."""
    if fmt == "csv":
        df.write.mode(mode).option("header", "true").csv(path)
    else:
        df.withColumn("FlightYear", F.year("FlightDate")).write.mode(mode) \
            .partitionBy("FlightYear").format(fmt).save(path)


def read_if_there(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table under ``path``, or no rows if nothing was written there yet.

    Any other failure is raised: taking it for an empty table would let the next
    write replace what is stored.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
