"""Top-k search of a query set against all vectors, shard by shard.

Vectors are dealt into shards and queries into blocks, both of bounded size.
Each pair of a shard and a block is searched in one task, and the shards' best
are merged for each query.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard and queries in a block, about.
SHARD = 8192
BLOCK = 2048

#: (ids, vectors, query ids, queries, k) to (query number, id, score) of each query's best.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))), F.lit(False))


def search_shards(vectors: DataFrame, is_query: Column, k: int, search: Search, score: str) -> DataFrame:
    """Each query's ``k`` best vectors: (query_id, rank, vec_id, score), ties to the smaller id.

    ``vectors`` has id and vector.  A query never finds its own id, and only
    vectors of its own length.
    """
    rows = vectors.withColumn("width", F.size("vector"))
    n, asked = rows.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    shards, blocks = max(1, math.ceil(n / SHARD)), max(1, math.ceil(asked / BLOCK))

    def dealt(part: str, parts: int, other: str, others: int) -> list[Column]:
        return ["width", "id", "vector", F.pmod(F.xxhash64("id", F.lit(part)), F.lit(parts)).alias(part), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other)]

    found = rows.select(*dealt("shard", shards, "block", blocks))
    asking = rows.where(is_query).select(*dealt("block", blocks, "shard", shards))

    def best(one: pd.DataFrame, two: pd.DataFrame) -> pd.DataFrame:
        if one.empty or two.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        queries = two["id"].to_numpy()
        row, ids, scores = search(one["id"].to_numpy(), np.stack(one["vector"]).astype(np.float64), queries, np.stack(two["vector"]).astype(np.float64), k)
        return pd.DataFrame({"query_id": queries[row], "vec_id": ids, "score": scores})

    keys = ["width", "shard", "block"]
    top = found.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInPandas(best, f"query_id long, vec_id long, score {score}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return top.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
