"""Session settings and the shared working folder of jobs.

Jobs never create a session inside a transform.  ``build_session`` is for the
command-line entry points; library functions receive the caller's session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on; every one is a standard Spark option.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def sizing(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Partition settings for an input of ``input_bytes``.

    Scan splits and shuffle partitions target ``partition_bytes`` each, so a
    task's share fits in executor memory; adaptive execution then merges small
    shuffle partitions and splits skewed ones at run time.
    """
    shuffle = max(200, min(100_000, input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes * 2),
    }


def build_session(app_name: str = "tarmac", master: str | None = None,
                  conf: dict[str, str] | None = None, input_bytes: int | None = None) -> SparkSession:
    """A session with the library's settings; ``input_bytes`` sizes partitions
    for the data the job will read (see :func:`sizing`)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = sizing(input_bytes) if input_bytes else {}
    for key, value in {**DEFAULT_CONF, **sized, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _context(spark: SparkSession):
    """The SparkContext, or None for a Spark Connect session, which has none."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set, since lineage cuts, stream checkpoints and
    job outputs written there have to survive the loss of an executor.  Only
    in local mode, where no other machine exists, a fresh folder is made and
    registered when the setting is missing.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = _context(spark)
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current.rstrip("/")
    master = (sc.master if sc is not None else spark.conf.get("spark.master", "")) or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="tarmac-")
    if sc is not None:
        sc.setCheckpointDir(folder)
    else:
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from that copy.

    Used where a job reads back what it writes, or reads a small intermediate
    several times: the copy survives lost executors, and later stages do not
    recompute the plan that produced it.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    sc = _context(spark)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def stored_copy(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and continue from there.

    For large intermediates with several uses: each use reads only its columns.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    name = f"tarmac-{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" in root and not root.startswith("file:"):
        return f"{root}/{name}"
    local = root[len("file:"):] if root.startswith("file:") else root
    path = os.path.join(local, name)
    os.makedirs(path, exist_ok=True)
    return path
