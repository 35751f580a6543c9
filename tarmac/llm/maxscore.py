"""Exact top-k search by score bounds (MaxScore).

Every dimension of a vector is a term with a posting list.  A query term's
share of a score lies between two bounds over the shard.  Terms with the least
to add are non-essential: together they cannot lift a vector into the best k.
The essential postings are summed for all vectors, and the others are looked up
only for vectors that can still compete.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shards import search_shards

#: Vectors scored in full to get a first threshold, and terms looked up between two comparisons.
FIRST = 256
STEP = 8


def _search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    postings = np.ascontiguousarray(vectors.T)
    low, high = postings.min(1), postings.max(1)
    rows, found, scores = [], [], []
    for row, (own, query) in enumerate(zip(query_ids, queries)):
        gain = np.abs(query) * (high - low)
        floor = np.minimum(query * low, query * high)
        terms = np.argsort(-gain, kind="stable")
        rest = np.append(np.cumsum(gain[terms][::-1])[::-1], 0.0)
        base = np.append(np.cumsum(floor[terms][::-1])[::-1], 0.0)
        most = rest + base  # the most that the terms from here on can add
        first = np.sort((vectors[:FIRST] @ query)[ids[:FIRST] != own])
        least = first[-k] if len(first) >= k else -np.inf
        # Terms are essential until the rest cannot lift even an average vector over the threshold.
        essential = max(1, int(np.searchsorted(-most, -least)) if np.isfinite(least) else len(terms))
        essential = min(essential, len(terms))
        score = query[terms[:essential]] @ postings[terms[:essential]]
        left = np.flatnonzero((score + most[essential] >= least) & (ids != own))
        score = score[left]
        for t in range(essential, len(terms), STEP):
            some = terms[t : t + STEP]
            score = score + query[some] @ postings[np.ix_(some, left)]
            stays = score + most[min(t + STEP, len(terms))] >= least
            left, score = left[stays], score[stays]
        best = np.lexsort((ids[left], -score))[:k]
        rows.append(np.full(len(best), row))
        found.append(ids[left[best]])
        scores.append(score[best])
    return np.concatenate(rows), np.concatenate(found), np.concatenate(scores).astype(np.int64)


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, exactly.

    ``vectors`` has id (long) and vector (whole numbers).  Returns (query_id, rank,
    vec_id, score), ties to the smaller id, all others if they are fewer than
    ``k``.  Scores are exact up to 2**53.
    """
    return search_shards(vectors, is_query, k, _search, "long")


def scaled(vector: Column, factor: int = 256) -> Column:
    """Components times ``factor``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor))
