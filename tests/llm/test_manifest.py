"""Hash trees against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tarmac.llm import merkle

SCHEMA = "doc_id long, lang string, text string, leaf string, at int"
COLUMNS = ["doc_id", "lang", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes, fanout):
    """The top of ``nodes`` and each one's siblings, level by level."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            run, place = divmod(at[i], fanout)
            near = nodes[run * fanout : (run + 1) * fanout]
            path.append(("".join(near[:place]), "".join(near[place + 1 :])))
            at[i] = run
        nodes = [sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def expected(rows, fanout):
    groups = {}
    for doc_id, lang, text, *_ in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf_of(doc_id, lang, text), doc_id))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: tree([leaf for *_, leaf, _ in sorted(groups[n], key=lambda r: r[:3])], fanout) for n in names}
    root, above = tree([trees[n][0] for n in names], fanout)
    return sorted((str(doc_id), leaf, trees[n][0], root, tuple(path + up)) for n, up in zip(names, above)
                  for (*_, leaf, doc_id), path in zip(sorted(groups[n], key=lambda r: r[:3]), trees[n][1]))


def rows_of(df):
    return sorted((str(r.doc_id), r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in df.collect())


@pytest.mark.parametrize("fanout, levels", [(8, 4), (8, 1), (3, 2)])
def test_trees_of_blocks_of_any_size(spark, monkeypatch, fanout, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    rows = [(i, ("en", "en", "en", "de", None)[i % 5], f"text {i}" if i % 9 else None, "x", 1) for i in range(800)]
    rows += [(None, "en", "no id", "x", 1), (7, "en", "again", "x", 1), (7, "en", "again", "x", 1), (3, "é", "alone", "x", 1), (4, "", "z" * 100_000, None, None)]
    got = merkle.manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), COLUMNS, fanout=fanout)
    assert rows_of(got) == expected(rows, fanout)


def test_a_changed_row_does_not_fit(spark):
    rows = [(i, "en", f"Text {i}", "x", 1) for i in range(30)]
    received = merkle.digest(F.col("doc_id"), F.col("lang"), F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    got = merkle.manifest(spark.createDataFrame(rows, SCHEMA).withColumn("received", received), COLUMNS, keep=["received", "at"])
    fits = got.select("doc_id", (merkle.folded(F.col("received"), F.col("proof")) == F.col("root")).alias("fits"),
                      merkle.proof_digest(F.col("proof")).alias("digest"), "proof").collect()
    assert all(r.fits == (r.doc_id % 3 != 0) for r in fits)
    assert all(r.digest == sha("".join(s.left + s.right for s in r.proof)) for r in fits)


def test_one_row_and_none(spark):
    one = merkle.manifest(spark.createDataFrame([(1, "en", "a", None, None)], SCHEMA), COLUMNS).first()
    assert one.leaf == one.subroot == one.root == leaf_of(1, "en", "a") and one.proof == []
    assert merkle.manifest(spark.createDataFrame([], SCHEMA), COLUMNS).collect() == []
