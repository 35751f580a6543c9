"""Approximate nearest neighbours with vantage-point trees.

Each shard is split again and again by the distance to one of its vectors, the
near half inside and the far half outside.  A query enters the half it lies in
and the other one only if the triangle inequality leaves room there for
something nearer than its k-th best.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from tarmac.llm.shards import search_shards

LEAF = 64


class _Tree:
    """Searches the rows of ``points`` for the nearest ones to many queries at once."""

    def __init__(self, points: np.ndarray, queries: np.ndarray, k: int, relax: float):
        self.points, self.queries, self.k, self.relax = points, queries, min(k, len(points)), relax
        self.far = np.full((len(queries), self.k), np.inf)
        self.near = np.full((len(queries), self.k), -1)
        self.root = self._build(np.arange(len(points)), np.random.default_rng(1))
        self._visit(self.root, np.arange(len(queries)))

    def _build(self, rows: np.ndarray, random: np.random.Generator):
        if len(rows) <= LEAF:
            return rows
        vantage = self.points[random.choice(rows)]
        apart = np.sqrt(((self.points[rows] - vantage) ** 2).sum(1))
        order = np.argsort(apart, kind="stable")
        half = len(rows) // 2
        inside, outside = rows[order[:half]], rows[order[half:]]
        return vantage, apart[order[half - 1]], apart[order[half]], self._build(inside, random), self._build(outside, random)

    def _visit(self, node, who: np.ndarray) -> None:
        if not len(who):
            return
        if isinstance(node, np.ndarray):
            points, queries = self.points[node], self.queries[who]
            apart = np.sqrt(np.maximum(0, (queries**2).sum(1)[:, None] + (points**2).sum(1) - 2 * queries @ points.T))
            # Most leaves hold nothing nearer than what most queries have already.
            some = apart.min(1) <= self.far[who].max(1)
            who, apart = who[some], apart[some]
            far = np.concatenate([self.far[who], apart], 1)
            near = np.concatenate([self.near[who], np.broadcast_to(node, apart.shape)], 1)
            best = np.argpartition(far, self.k - 1, 1)[:, : self.k]
            self.far[who], self.near[who] = np.take_along_axis(far, best, 1), np.take_along_axis(near, best, 1)
            return
        vantage, edge_in, edge_out, inside, outside = node
        apart = np.sqrt(((self.queries[who] - vantage) ** 2).sum(1))
        within = apart <= (edge_in + edge_out) / 2
        self._visit(inside, who[within])
        # The other half holds nothing nearer than the gap to its edge.  Both who begin there
        # and who still have to look there enter the outer half together.
        self._visit(outside, who[~within | (edge_out - apart <= self._reach(who))])
        self._visit(inside, who[~within & (apart - edge_in <= self._reach(who))])

    def _reach(self, who: np.ndarray) -> np.ndarray:
        return self.far[who].max(1) / self.relax + 1e-9


def _searcher(relax: float):
    def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
        # Equal vectors are one point with all their ids, so that many copies are no harder than one.
        _, at, copy = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
        points = vectors[at]
        order = np.lexsort((ids, copy.ravel()))
        ids = ids[order]
        first = np.searchsorted(copy.ravel()[order], np.arange(len(points) + 1))
        # One more coordinate puts all points on a sphere, where the nearest has the largest inner product.
        square = (points**2).sum(1)
        lifted = np.column_stack([points, np.sqrt(np.maximum(0, square.max() - square))])
        length = np.sqrt(square.max() / (queries**2).sum(1))[:, None]
        near = _Tree(lifted, np.column_stack([queries * length, np.zeros(len(queries))]), k + 1, relax).near
        rows, found, scores = [], [], []
        for row, own in enumerate(query_ids):
            hits = near[row][near[row] >= 0]
            score = (points[hits] * queries[row]).sum(1)
            some = [ids[first[h] : min(first[h + 1], first[h] + k + 1)] for h in hits]
            each, name = np.repeat(score, [len(s) for s in some]), np.concatenate(some)
            each, name = each[name != own], name[name != own]
            best = np.lexsort((name, -each))[:k]
            rows.append(np.full(len(best), row))
            found.append(name[best])
            scores.append(each[best])
        return np.concatenate(rows), np.concatenate(found), np.concatenate(scores)

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int, relax: float = 1.1) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    ``vectors`` has id (long) and vector (not all zero).  Returns (query_id, rank,
    vec_id, score), ties to the smaller id.  ``relax`` of 1 searches exactly; more
    skips halves that could hold something only slightly nearer.
    """
    return search_shards(vectors, is_query, k, _searcher(relax), "double")
