"""Repeated passages across documents, from suffixes partitioned by their prefixes.

Every word starts a suffix of its document.  Suffixes that share a long prefix
meet under one deep inner node of a suffix tree, and such a node is a passage
that repeats.  The tree is never held whole: suffixes are first told apart by a
short prefix, only those whose short prefix occurs in several documents are
followed to full depth, and each partition then reads its suffixes in sorted
order, where the leaves under one node are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import mix, runs, split_words, text_chunks

#: Words in a short prefix.
SHORT = 4


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value among each ``width`` neighbours."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[: len(out) - step], out[step:])
        done += step
    return out


def _suffixes(column: pa.Array, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per text, for each suffix of at least ``depth`` words: its short prefix and two hashes of its first ``depth`` words.

    The short prefix is the one with the smallest hash inside those words.  Equal
    passages thus have equal ones, and about a fifth as many differ in a text.
    """
    short = min(SHORT, depth)
    for first, end, data, offsets in text_chunks(column):
        found = split_words(data, offsets)
        at = np.searchsorted(found.row, np.arange(end - first + 1))
        full = runs(found.hash, depth, salt=2)
        check = runs(mix(found.hash), depth, salt=3)
        low = _lowest(runs(found.hash, short, salt=1), depth - short + 1) if len(full) else full
        for s, e in zip(at[:-1], at[1:]):
            n = max(0, e - s - depth + 1)
            yield low[s : s + n], full[s : s + n], check[s : s + n]


def _batches(ids: pa.Array, counts: list[int], columns: list[np.ndarray], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size with each row's id repeated ``counts`` times."""
    rows = np.repeat(np.arange(len(counts)), counts)
    for i in range(0, len(rows), 1 << 16):
        part = slice(i, i + (1 << 16))
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows[part])), *(pa.array(c[part]) for c in columns)], names)


def _short_prefixes(depth: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(low) for low, _, _ in _suffixes(batch.column(1), depth)]
            if found:
                yield from _batches(batch.column(0), [len(x) for x in found], [np.concatenate(found).view(np.int64)], ["id", "prefix"])

    return emit


def _followed(depth: int):
    """Suffixes whose short prefix is in the row's list of shared ones."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            counts, places, fulls, checks = [], [], [], []
            shared = batch.column(2)
            for i, (low, full, check) in enumerate(_suffixes(batch.column(1), depth)):
                place = np.flatnonzero(np.isin(low.view(np.int64), shared[i].values.to_numpy()))
                counts.append(len(place))
                places.append(place.astype(np.int32))
                fulls.append(full[place])
                checks.append((check[place] >> np.uint64(32)).astype(np.uint32).view(np.int32))
            if counts:
                yield from _batches(batch.column(0), counts, [np.concatenate(places), np.concatenate(fulls).view(np.int64), np.concatenate(checks)], ["id", "place", "full", "check"])

    return emit


class _Leaves:
    """Reads rows sorted by key and document, and names the first document under each key.

    Only the last key, its first document and whether another one followed are
    remembered, so a passage in very many documents takes no more memory.
    """

    def __init__(self) -> None:
        self.key, self.first, self.more = None, None, False

    def read(self, docs: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each row: first document of its key, whether the row has another one, whether it is the first such row."""
        new = np.ones(len(docs), bool)
        new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
        goes_on = self.key == tuple(k[0] for k in keys)
        new[0] = not goes_on
        start = np.maximum.accumulate(np.where(new, np.arange(len(docs)), -1))
        first = np.where(start < 0, self.first if goes_on else docs[0], docs[start])
        other = docs != first
        before = np.empty_like(other)
        before[0], before[1:] = goes_on and self.more, other[:-1]
        opens = other & (~before | new)
        self.key, self.first, self.more = tuple(k[-1] for k in keys), first[-1], bool(other[-1])
        return first, other, opens


def _shared_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the prefixes of several documents, once for each of them."""
    leaves = _Leaves()
    for batch in batches:
        if batch.num_rows:
            docs, prefix = (batch.column(i).to_numpy() for i in range(2))
            first, other, opens = leaves.read(docs, prefix)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([docs[other], first[opens]])), pa.array(np.concatenate([prefix[other], prefix[opens]]))], ["id", "prefix"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the suffixes whose passage also starts in a smaller document."""
    leaves = _Leaves()
    for batch in batches:
        if batch.num_rows:
            docs, place, full, check = (batch.column(i).to_numpy() for i in range(4))
            _, other, _ = leaves.read(docs, full, check)
            yield pa.RecordBatch.from_arrays([pa.array(docs[other]), pa.array(place[other])], ["id", "place"])


def _without(depth: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, texts = [], [], []
            for text, places in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2)):
                words = (text or b"").split()
                gone = 0
                if places.values is not None:
                    edge = np.zeros(len(words) + 1, np.int32)
                    at = places.values.to_numpy()
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + depth, -1)
                    keep = np.cumsum(edge[:-1]) == 0
                    gone = len(words) - int(keep.sum())
                    words_left = [w for w, k in zip(words, keep) if k]
                else:
                    words_left = words
                total.append(len(words))
                removed.append(gone)
                texts.append(b" ".join(words_left))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept_text"])

    return emit


def remove_repeats(docs: DataFrame, depth: int = 13, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every passage of at least ``depth`` words that a document with a smaller id also holds.

    Returns one row per row of ``docs``: (``id``, n_words, n_removed, kept_text),
    the kept words joined by single spaces.  Passages are judged on the input, so
    the order of removal plays no part.  A null text has no words; repeats inside
    one document stay; a row without an id is kept whole.  Ids are integers.
    """
    # Both joins below read the same shuffled texts, so neither may add a filter of its own.
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    prefixes = texts.where("id IS NOT NULL").mapInArrow(_short_prefixes(depth), "id long, prefix long")
    shared = prefixes.repartition("prefix").sortWithinPartitions("prefix", "id").mapInArrow(_shared_prefixes, "id long, prefix long")
    by_doc = shared.groupBy("id").agg(F.collect_list("prefix").alias("shared"))
    suffixes = texts.join(by_doc, "id", "left").select("id", "text", "shared").mapInArrow(_followed(depth), "id long, place int, full long, check int")
    repeats = suffixes.repartition("full").sortWithinPartitions("full", "check", "id").mapInArrow(_repeats, "id long, place int")
    places = repeats.groupBy("id").agg(F.collect_list("place").alias("places"))
    left = texts.join(places, "id", "left").select("id", "text", "places").mapInArrow(_without(depth), "id long, n_words long, n_removed long, kept_text string")
    return left.withColumnRenamed("id", id)
