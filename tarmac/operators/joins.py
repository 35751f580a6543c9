"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import cut_lineage

# Small sides up to this many rows are broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


def checked_broadcast(small: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``small`` for broadcast when it really has at most ``row_limit`` rows.

    The small side is computed once and kept in the checkpoint folder, so
    counting it and joining with it do not compute it twice.  Beyond the limit
    the copy is returned unmarked and Spark plans a shuffle join.
    """
    kept = cut_lineage(small)
    if kept.limit(row_limit + 1).count() <= row_limit:
        return F.broadcast(kept)
    return kept
