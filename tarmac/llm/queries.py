"""The operators applied to a folder of tables, one function per question."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.langid import identify, learn_profiles
from tarmac.llm.maxscore import scaled, top_k
from tarmac.llm.mixing import mix_sources
from tarmac.llm.neardup import near_duplicates
from tarmac.llm.pages import main_text
from tarmac.llm.pieces import Vocabulary, decoded, encode_texts, model_path
from tarmac.llm.rendezvous import shard_records
from tarmac.llm.secrets import findings, scan
from tarmac.llm.shards import usable
from tarmac.llm.substrings import remove_repeats
from tarmac.llm.tables import table
from tarmac.llm.urls import judge_urls
from tarmac.llm.vptree import nearest

# Hosts and paths that are let through or kept out; the longest that covers a URL decides.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def secrets_found(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, access keys and long hexadecimal values in every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = findings(docs, scan(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates(table(spark, root, "documents"), words=3, similarity=0.85)


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 13-word passages that smaller documents hold."""
    left = remove_repeats(table(spark, root, "documents"), depth=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, root, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes in which every third source weighs 3, 1 and 2."""
    mixed = mix_sources(table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", F.get("turns", F.lit(0))["position"].alias("position"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = learn_profiles(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles).drop("text")


def best_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the largest inner product, in steps of 1/256, for every fiftieth vector."""
    vectors = table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")).where(usable(F.col("vector")))
    return top_k(vectors.withColumn("vector", scaled(F.col("vector"))), F.col("id") % 50 == 0, 5)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The twenty vectors with the largest inner product found for every twentieth vector."""
    vectors = table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    usual = vectors.where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    return nearest(usual, F.col("id") % 20 == 0, 20)


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to the same text."""
    vocabulary = Vocabulary(model_path())
    docs = encode_texts(table(spark, root, "documents").select("doc_id", "text"), vocabulary)
    return docs.select("doc_id", F.coalesce(F.array_size("ids"), F.lit(0)).cast("long").alias("n_ids"), "ids", decoded(F.col("ids"), vocabulary).eqNullSafe(F.col("text")).alias("restored"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page, and how many of its lines the nearest page of the host repeats."""
    return main_text(table(spark, root, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_repeated")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document by its id, among 24 equal ones and with one more."""
    placed = shard_records(table(spark, root, "documents"), [1.0] * 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
