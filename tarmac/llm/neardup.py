"""Near-duplicate documents: minwise sketches, banded buckets, star-shaped candidates.

One hash pass gives a document's whole signature (one-permutation hashing):
the hash range is cut into bins, each bin keeps its smallest shingle hash, and
an empty bin borrows from a filled bin chosen by a fixed random order.
Documents that agree on all bins of one band share a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import components
from tarmac.llm.tables import saved
from tarmac.llm.words import PLACES, mix, runs, split_words, text_chunks

#: Bins of a signature; the first half of them makes the bands, all serve to estimate similarity.
BINS = 480
#: Largest chance that a pair exactly at the wanted similarity shares no bucket.
MISS = 1e-5
#: Shingles that one side of a comparison holds in memory, give or take a document.
BLOCK = 1 << 21
_BORROW = np.random.default_rng(7).random((BINS, BINS), np.float32)
_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_SALT = mix(np.arange(5001, 5001 + BINS, dtype=np.uint64))


def band_rows(similarity: float) -> int:
    """The longest band that keeps the chance of missing a pair under ``MISS``."""
    fits = [r for r in range(1, 13) if (1 - similarity**r) ** (BINS // 2 // r) <= MISS]
    return max(fits, default=1)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes.

    A text with fewer words than a shingle has its whole sequence as the only
    one; a null text or one without words has none.
    """
    for first, end, data, offsets in text_chunks(column):
        found = split_words(data, offsets, lower=True)
        at = np.searchsorted(found.row, np.arange(end - first + 1))
        full = runs(found.hash, words, salt=words)
        for s, e in zip(at[:-1], at[1:]):
            if e - s >= words:
                yield np.unique(full[s : e - words + 1])
            else:
                yield runs(found.hash[s:e], e - s, salt=int(e - s)) if e > s else full[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash per bin of sorted ``shingles``, empty bins densified."""
    bins = (((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled = bins[first]
    out = np.zeros(BINS, np.uint64)
    out[filled] = shingles[first]
    if len(filled) < BINS:
        empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
        out[empty] = out[filled[_BORROW[np.ix_(empty, filled)].argmin(1)]]
    return out


def _sketcher(words: int, rows: int):
    bands = BINS // 2 // rows
    place = PLACES[:rows]
    number = np.arange(1, bands + 1, dtype=np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, checks, keys, bits = [], [], [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                sizes.append(len(shingles))
                sums.append(shingles.sum(dtype=np.uint64))
                checks.append(mix(shingles).sum(dtype=np.uint64))
                if not len(shingles):
                    keys.append(None)
                    bits.append(None)
                    continue
                bins = signature(shingles)
                keys.append(mix((bins[: bands * rows].reshape(bands, rows) * place).sum(1, dtype=np.uint64) + number).view(np.int64))
                two = (mix(bins ^ _SALT) & np.uint64(3)).astype(np.uint8).reshape(-1, 4)
                bits.append((two << _SHIFTS).sum(1, dtype=np.uint8).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(sums, np.uint64).view(np.int64)),
                 pa.array(np.array(checks, np.uint64).view(np.int64)), pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                ["id", "size", "set_sum", "set_check", "bands", "bits"])

    return sketch


def _linker(words: int, similarity: float):
    percent = round(100 * similarity)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(shingle_sets(batch.column(2), words), shingle_sets(batch.column(3), words)):
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return link


def _shingler(words: int):
    """Each text's shingle set as a list, in batches of bounded size."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, held, found = 0, 0, []
            for row, shingles in enumerate(shingle_sets(batch.column(1), words), 1):
                found.append(shingles.view(np.int64))
                held += len(shingles)
                if held >= BLOCK or row == batch.num_rows:
                    offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, row - first), lists], ["id", "shingles"])
                    first, held, found = row, 0, []

    return emit


def _block_linker(similarity: float):
    """Compares every document of one block with every one of another, on their full sets.

    A document on the left gets one link to each other group that holds a similar
    one, as more would join nothing further.
    """
    percent = round(100 * similarity)

    def link(left: pa.Table, right: pa.Table) -> pa.Table:
        size = pc.list_value_length(right["shingles"]).to_numpy()
        right, size = right.take(np.argsort(size, kind="stable")), np.sort(size)
        start = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        known, code = np.unique(pc.list_flatten(right["shingles"]).to_numpy(), return_inverse=True)
        code = code.astype(np.int32)
        groups = pc.unique(right["group"])
        group = pc.index_in(right["group"], groups).to_numpy()
        own = pc.fill_null(pc.index_in(left["group"], groups), -1).to_numpy()
        present = np.zeros(len(known), np.int32)
        rows, partners = [], []
        for row, shingles in enumerate(left["shingles"]):
            shingles = shingles.values.to_numpy()
            low = np.searchsorted(size, len(shingles) * similarity - 1)
            high = np.searchsorted(size, len(shingles) / similarity + 1, "right")
            if low == high:
                continue
            place = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
            place = place[known[place] == shingles]
            present[place] = 1
            both = np.add.reduceat(present[code[start[low] : start[high]]], start[low:high] - start[low])
            present[place] = 0
            near = (100 * both >= percent * (len(shingles) + size[low:high] - both)) & (group[low:high] != own[row])
            near = np.flatnonzero(near) + low
            near = near[np.unique(group[near], return_index=True)[1]]
            rows.append(np.full(len(near), row))
            partners.append(near)
        rows, partners = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (rows, partners))
        return pa.table({"a": left["id"].take(pa.array(rows)), "b": right["id"].take(pa.array(partners))})

    return link


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, similarity: float, kind: str) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    one = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(_linker(words, similarity), f"a {kind}, b {kind}")


def _may_link(similarity: float) -> Column:
    """Whether sizes and sketches of two sides allow the wanted similarity.

    A sketch has two bits of each bin, which agree if the bins do, and else once
    in four times.  A pair is passed over only when it differs in so many bins
    that this has a chance of some ``MISS`` at the wanted similarity.
    """
    differ = (1 - similarity) * 3 / 4
    most = BINS * differ + 4.3 * math.sqrt(BINS * differ * (1 - differ))

    def unlike(i: int) -> Column:
        bits = F.col("x.bits")[i].bitwiseXOR(F.col("y.bits")[i])
        return F.bit_count(bits.bitwiseOR(F.shiftright(bits, 1)).bitwiseAND(F.lit(0x5555555555555555)))

    apart = sum((unlike(i) for i in range(1, BINS // 32)), unlike(0))
    small, large = F.least("x.size", "y.size"), F.greatest("x.size", "y.size")
    return (small * 100 >= large * round(100 * similarity)) & (apart <= most)


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingle sets have at least the wanted Jaccard similarity.

    Returns one row per row of ``docs``: (``id``, n_shingles, component_id, kept),
    where component_id is the smallest id that links lead to and kept marks that
    document.  A document without words links to nothing and stays.  Rows that
    repeat an id share its fate.  Shingles are ``words`` consecutive words with
    A-Z in lower case.

    Exact copies collapse first.  Every bucket then links its members to its
    smallest one, a star, so candidate pairs grow with the members and not with
    their square.  Only where a bucket still holds several groups are the
    members outside its largest group compared with the rest.  Every link is
    confirmed on the full sets.
    """
    kind = docs.schema[id].dataType.simpleString()
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    rows = band_rows(similarity)
    made = texts.mapInArrow(_sketcher(words, rows), f"id {kind}, size long, set_sum long, set_check long, bands array<long>, bits array<long>")
    sketches = saved(made, "sketches")
    same = ["size", "set_sum", "set_check"]
    reps = saved(sketches.where("size > 0").groupBy(*same).agg(F.min(F.struct("id", "bands", "bits")).alias("one"))
                 .select(*same, "one.*"), "distinct-sets")

    members = reps.select("id", F.explode("bands").alias("band"))
    stars = members.groupBy("band").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1").select("band", "a")
    sides = reps.select("id", "size", "bits")
    pairs = members.join(stars, "band").where("id <> a").select("a", F.col("id").alias("b")).distinct()
    near = (pairs.join(sides.select(F.col("id").alias("a"), F.struct("size", "bits").alias("x")), "a")
            .join(sides.select(F.col("id").alias("b"), F.struct("size", "bits").alias("y")), "b")
            .where(_may_link(similarity)).select("a", "b"))
    links = saved(_confirmed(near, texts, words, similarity, kind), "links")
    groups = components(links)

    more = saved(_across_groups(reps, groups, texts, words, similarity, kind), "links")
    if not more.isEmpty():
        groups = components(links.union(more))

    classes = reps.join(groups.withColumnRenamed("node", "id"), "id", "left").select(*same, F.coalesce("label", "id").alias("group"))
    return (sketches.select("id", *same).join(classes, same, "left")
            .select(F.col("id").alias(id), F.col("size").alias("n_shingles"), F.coalesce("group", "id").alias("component_id"))
            .withColumn("kept", F.col(id).eqNullSafe(F.col("component_id"))))


def _across_groups(reps: DataFrame, groups: DataFrame, texts: DataFrame, words: int, similarity: float, kind: str) -> DataFrame:
    """Links between documents that share a bucket but not yet a group.

    One of the two is outside the bucket's largest group.  All buckets with the
    same largest group are handled together, so a document is sent there once and
    not once for each bucket, and two documents meet once.
    """
    known = (reps.join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("id", "size", F.coalesce("label", "id").alias("group"), F.explode("bands").alias("band")))
    counts = known.groupBy("band", "group").agg(F.count("*").alias("n"))
    mixed = counts.groupBy("band").agg(F.max(F.struct("n", "group")).alias("top"), F.count("*").alias("groups")).where("groups > 1")
    near = saved(known.join(mixed.select("band", F.col("top.group").alias("main")), "band").select("main", "id", "size", "group").distinct(), "mixed-buckets")
    sets = saved(texts.join(near.select("id").distinct(), "id", "left_semi").mapInArrow(_shingler(words), f"id {kind}, shingles array<long>"), "shingles")

    outside = F.col("group") != F.col("main")
    blocks = near.groupBy("main").agg(
        F.ceil(F.sum(F.when(outside, F.col("size"))) / BLOCK).alias("lefts"), F.ceil(F.sum("size") / BLOCK).alias("rights"))
    dealt = near.join(blocks, "main").join(sets, "id").withColumn("hash", F.xxhash64("id"))

    def side(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row once for every block of the other side, under column names of its own."""
        named = [F.col(name).alias(name) for name in ("main", "id", "group", "shingles")]
        return rows.select(*named, F.pmod("hash", own).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))

    key = ["main", "lefts", "rights"]
    left, right = side(dealt.where(outside), "lefts", "rights"), side(dealt, "rights", "lefts")
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(_block_linker(similarity), f"a {kind}, b {kind}")
