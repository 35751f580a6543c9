"""Corpus operators against plain Python versions of them, on small odd tables."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm.langid import identify, learn_profiles
from tarmac.llm.maxscore import top_k
from tarmac.llm.mixing import mix_sources
from tarmac.llm.neardup import near_duplicates
from tarmac.llm.pages import lines, main_text, shared_lines
from tarmac.llm.pieces import Vocabulary, decoded, encode_texts, model_path
from tarmac.llm.secrets import LEDGER, RULES, findings, redacted, scan
from tarmac.llm.shards import usable
from tarmac.llm.substrings import remove_repeats
from tarmac.llm.urls import judge_urls
from tarmac.llm.vptree import LEAF, _Tree, nearest

WORDS = [f"w{i}" for i in range(400)]


def _texts(seed: int) -> list[str | None]:
    """Invented texts: nulls, blanks, short ones, copies, near copies and shared passages."""
    r = random.Random(seed)
    long = [r.choices(WORDS, k=120) for _ in range(12)]
    near = []
    for words in long[:4]:
        for edits in (1, 2, 3, 6):
            copy = list(words)
            for at in r.sample(range(len(copy)), edits):
                copy[at] = r.choice(WORDS)
            near.append(copy)
    passage = r.choices(WORDS, k=30)
    mixed = [r.choices(WORDS, k=20) + passage + r.choices(WORDS, k=20) for _ in range(5)]
    rows: list[str | None] = [" ".join(w) for w in long + near + mixed + long[:3]]
    return rows + [None, "", " \t\n", "one", "one", "Two words", "two WORDS", "same " * 40, "x y z q"]


def _docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int")


def _compare_groups(spark, texts, words, similarity):
    """Groups found must be those of an exact comparison of all pairs."""
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= round(100 * similarity) * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in near_duplicates(_docs(spark, texts), words, similarity).collect()}
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(texts))] == [(len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]
    return group


@pytest.mark.parametrize("words, similarity", [(3, 0.85), (5, 0.8)])
def test_near_duplicates(spark, words, similarity):
    _compare_groups(spark, _texts(1), words, similarity)


def test_copies_just_under_the_threshold(spark, monkeypatch):
    """Invented copies of one text, most of which differ slightly too much, compared in several blocks."""
    monkeypatch.setattr("tarmac.llm.neardup.BLOCK", 5_000)
    r = random.Random(8)
    base = r.choices(WORDS, k=100)
    texts = []
    for _ in range(250):
        copy = list(base)
        for at in r.sample(range(len(copy)), r.choice((1, 2, 4, 5, 6))):
            copy[at] = r.choice(WORDS)
        texts.append(" ".join(copy))
    groups = set(_compare_groups(spark, texts, 3, 0.85))
    assert 10 < len(groups) < 240


def test_repeated_passages(spark):
    texts = _texts(2)
    split = [(t or "").encode().split() for t in texts]
    first: dict[tuple, int] = {}
    for i, w in enumerate(split):
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j : j + 13]), i)
    got = {r.doc_id: r for r in remove_repeats(_docs(spark, texts)).collect()}
    for i, w in enumerate(split):
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < i for k in range(j, j + 13)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(w), len(gone), kept)


# Credentials made up for the test.
SECRETS = ["password=short", "password=token:abcdefg", "API_KEY: 'Zz19+/_.x'", "é🎉 token = abcdef123", "AKIA" + "A1" * 9, "f" * 24 + "g" + "0" * 23,
           "secret=" + "ab12" * 8, None, "", "no secret here", "secret=" + "ab12" * 8]


def test_secrets_and_ledger(spark):
    docs = spark.createDataFrame(list(enumerate(SECRETS)), "doc_id long, text string")
    ledger = scan(docs)
    got = {r.doc_id: r for r in findings(docs, ledger).withColumn("clean", redacted(F.col("text"), F.col("secrets"))).collect()}
    plain = [re.compile(RULES[0].pattern), re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")]
    for i, text in enumerate(SECRETS):
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(plain) for m in p.finditer(text or "") if len(m[RULES[k].measured]) >= RULES[k].least)
        assert [(s.start, s.rank, s.end) for s in got[i].secrets] == want
    assert got[3].clean == "é🎉 [secret]" and got[9].clean == SECRETS[9] and got[7].clean is None
    assert scan(docs, ledger).count() == 0
    newer = (RULES[0]._replace(version=2), *RULES[1:])
    assert {(r.kind, r.version) for r in scan(docs, ledger, rules=newer).collect()} == {("assign", 2)}
    assert scan(docs.limit(0), spark.createDataFrame([], LEDGER)).count() == 0


def test_languages(spark):
    # Two invented languages with different letters.
    r = random.Random(3)
    rows = [(i, " ".join("".join(r.choices("abcde" if i % 2 else "vwxyz", k=5)) for _ in range(30)), "ab" if i % 2 else "vz") for i in range(40)]
    docs = spark.createDataFrame(rows + [(90, None, "ab"), (91, "12 !", "ab"), (92, "", None)], "doc_id long, text string, lang string")
    got = {x.doc_id: (x.lang_pred, x.score) for x in identify(docs, learn_profiles(docs.where("doc_id < 20"))).collect()}
    assert all(got[i][0] == lang and 0 < got[i][1] <= 1 for i, _, lang in rows)
    assert got[90] == got[91] == got[92] == ("und", 0.0)
    assert identify(docs, learn_profiles(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_url_rules(spark):
    listed = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x/", "allow"), ("a.com", "/page", "block")]
    urls = ["http://A.com/x/1?q", "https://b.a.com/x/", "ftp://c.b.a.com/x/y#z", "http://a.com/page", "http://a.com/pages", "http://com", "x.com/", None, "", "http://za.com/x/"]
    rules = spark.createDataFrame(listed, "host string, path string, verdict string")
    got = {r.url: (r.rule, r.verdict) for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    assert got == {urls[0]: ("a.com/x/", "block"), urls[1]: ("b.a.com/x/", "allow"), urls[2]: ("b.a.com/x/", "allow"), urls[3]: ("a.com/page", "block"),
                   urls[4]: ("com/", "allow"), urls[5]: (None, "allow"), urls[6]: (None, "allow"), None: (None, "allow"), "": (None, "allow"), urls[9]: ("com/", "allow")}
    assert judge_urls(spark.createDataFrame([("http://a.com/",)], "url string"), rules.limit(0)).first().rule is None


def test_mixing_meets_targets(spark):
    docs = _docs(spark, _texts(4))
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    taken: dict = {}
    for r in rows:
        assert r.taken <= 2 * r.size and all(0 <= t.position <= 1 for t in r.turns)
        taken.setdefault((r.source, r.target, r.source_size), []).append(r.taken)
    assert all(abs(sum(t) - target) <= 1 and target <= 2 * size for (_, target, size), t in taken.items())
    assert math.isclose(sum(target for _, target, _ in taken), 1.5 * sum(size for _, _, size in taken))
    assert rows == mix_sources(docs.repartition(5)).collect()
    assert mix_sources(docs.limit(0)).count() == 0


def test_vector_searches(spark):
    r = random.Random(5)
    rows = [(i, [float(r.randint(-9, 9)) for _ in range(8)]) for i in range(300)] + [(i, [3.0, 1.0, 0.0, 0.0, 0.0, 0.0, 2.0, 9.0]) for i in range(300, 400)]
    odd = [(500, None), (510, []), (520, [1.0, None] * 4), (530, [math.nan] * 8), (540, [math.inf] * 8)]
    vectors = spark.createDataFrame(rows + odd, "id long, vector array<double>").where(usable(F.col("vector")))
    want = {}
    for i, q in rows[::10]:
        best = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in rows if j != i)[:5]
        want[i] = [(j, -s) for s, j in best]
    for found in (top_k(vectors, F.col("id") % 10 == 0, 5), nearest(vectors, F.col("id") % 10 == 0, 5, relax=1.0)):
        got: dict = {}
        for row in found.orderBy("query_id", "rank").collect():
            got.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert got == want


def test_usual_search_finds_most_of_the_nearest(spark):
    # Clusters of different sizes, and 300 copies of one vector.
    random_ = np.random.default_rng(11)
    centres = random_.normal(size=(25, 24))
    points = centres[random_.integers(0, 25, 4000) * random_.integers(0, 2, 4000)] + 0.3 * random_.normal(size=(4000, 24))
    points[1000:1300] = points[1000]
    vectors = spark.createDataFrame([(i, p) for i, p in enumerate(points.tolist())], "id long, vector array<double>")
    found: dict = {}
    for r in nearest(vectors, F.col("id") % 20 == 0, 20).collect():
        found.setdefault(r.query_id, []).append(r.score)
    hits = 0
    for q in range(0, 4000, 20):
        scores = np.delete(points @ points[q], q)
        hits += sum(s >= np.sort(scores)[-20] - 1e-9 for s in found[q])
    assert hits >= 0.9 * 20 * 200


def test_queries_enter_the_halves_of_a_tree_together():
    class Counted(_Tree):
        leaves = 0

        def _visit(self, node, who):
            self.leaves += isinstance(node, np.ndarray)
            super()._visit(node, who)

    random_ = np.random.default_rng(3)
    points, queries = random_.normal(size=(16 * LEAF, 12)), random_.normal(size=(200, 12))
    tree = Counted(points, queries, 5, 1.0)
    assert tree.leaves <= 3**4  # three visits at each of four levels
    apart = ((queries[:, None] - points) ** 2).sum(2)
    assert (np.sort(tree.near, 1) == np.sort(np.argsort(apart, 1)[:, :5], 1)).all()


def test_pieces_restore_every_text(spark):
    texts = _texts(6) + ["▁ literal ▁▁", "  spaces   and\nlines\r\n", "🎉é" * 50, "a" * 5000, "x²." * 9]
    vocabulary = Vocabulary(model_path())
    docs = encode_texts(_docs(spark, texts), vocabulary)
    for row in docs.withColumn("again", decoded(F.col("ids"), vocabulary)).collect():
        assert row.again == row.text
        if row.text:
            assert row.ids == list(vocabulary.stream(" " + row.text))


def test_short_words_are_streamed():
    streamed = []

    class Watched(Vocabulary):
        def stream(self, text):
            streamed.append(text)
            return super().stream(text)

    encode = Watched(model_path()).encoder()
    assert encode("qzv xkcd qzv") and streamed == [" qzv", " xkcd"]


def test_pages(spark):
    frame = "<div>Site name</div>{}<div>All rights reserved</div>"
    pages = [(1, "http://a.com/1", "<nav>menu</nav><article><h1>T &amp; u</h1><p>one<br>two <b>three</b></article><p>after"),
             (2, "http://b.com/1", frame.format("<p>first text")), (3, "http://b.com/2", frame.format("<p>second  text")),
             (4, "http://b.com/2", None), (5, None, "<p>alone<!-- no --><script>var a='</p>'</script>"), (6, "http://c.com/", "")]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: "T & u\none two three", 2: "first text", 3: "second text", 4: "", 5: "alone", 6: ""}
    assert lines("<div class='reader-comments'>x</div><main>y</main>") == (["x", "y"], "xm")


@pytest.mark.parametrize("html, places", [
    ("<body class='page no-sidebar'>a<article>b</article>", "om"),
    ("<body class='search'>a<article>b</article>", "om"),
    ("<div class='has-banner'>a<article>b</article></div>", "om"),
    ("<p>a</p><form>b<article>c</article></form>", "oxm"),
    ("<form><h1>a</h1><nav>b</nav><p>c</form>", "oxo"),
    ("<div class='widget'>a<main>b</main></div>", "xm"),
    ("<div class='widget'>a<article>b<article>c</article></article></div>", "xoo"),
    ("<article>a<div class='related'>b<article>c</article></div></article>", "mxx"),
    ("<nav>a<article>b</article></nav><article class='comment'>c</article>", "xxx"),
    ("<article><h2 id='related-work'>a</h2><ul class='share-buttons'>b</ul></article>", "mx"),
])
def test_articles_in_wrappers(html, places):
    assert lines(html)[1] == places


def test_copies_of_a_page_keep_their_text(spark):
    page = "<div>Site name</div><p>{}<div>All rights reserved</div>"
    pages = [(i, f"http://a.com/x?from={i}", page.format("copied text")) for i in range(40)] + [(40, "http://a.com/y", page.format("other text"))]
    pages += [(i, f"http://b.com/{i}", "<p>only text") for i in range(50, 53)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    want = {i: "copied text" for i in range(40)} | {40: "other text"} | {i: "only text" for i in range(50, 53)}
    assert {r.page_id: r.text for r in main_text(table).collect()} == want


def test_pages_with_an_article_are_compared_too(spark):
    page = "<nav>menu</nav><article><h1>Report</h1><p>{}<p>menu</article><footer>{}</footer>"
    pages = [(1, "http://a.com/1", page.format("first", 1)), (2, "http://a.com/2", page.format("second", 2)), (3, "http://a.com/2?copy", page.format("second", 3)),
             (4, "http://a.com/3", "<nav>third</nav><article><p>second<p>third</article>"), (5, "http://a.com/4", "<p>menu<p>fifth"), (6, "http://b.com/1", page.format("first", 1)),
             (None, "http://a.com/1", page.format("first", 1))]
    got = sorted((r.page_id or 0, r.text, r.n_repeated) for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect())
    assert got == [(0, "Report\nfirst\nmenu", 2), (1, "Report\nfirst\nmenu", 2), (2, "Report\nsecond\nmenu", 2), (3, "Report\nsecond\nmenu", 2),
                   (4, "second\nthird", 1), (5, "menu\nfifth", 0), (6, "Report\nfirst\nmenu", 0)]


def test_long_copies_are_compared_in_little_memory():
    page = [str(i) for i in range(200_000)]
    assert len(shared_lines([*page[:100_000], "one", *page[100_000:]], [*page[:100_000], "two", *page[100_000:]])) == len(page)


def test_neighbours_do_not_depend_on_the_parts(spark):
    page = "<div>Site name</div><p>text {}<div>All rights reserved</div>"
    table = spark.createDataFrame([(i, f"http://a.com/{i}", page.format(i)) for i in range(12)], "page_id long, url string, html string")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert {r.page_id: r.text for r in main_text(table).collect()} == {i: f"text {i}" for i in range(12)}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)


def test_shared_lines_are_a_longest_common_subsequence():
    r = random.Random(8)
    for _ in range(300):
        a, b = (r.choices("abcd", k=r.randint(0, 9)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        shared = shared_lines(a, b)
        left = iter(b)
        assert len(shared) == best[-1][-1] and all(a[i] in left for i in sorted(shared))

