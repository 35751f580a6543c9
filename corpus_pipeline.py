"""From raw documents to encoded training text, in five stages.

Each stage takes the documents that the one before it kept, and is written as a
table before the next one reads it.  All but the last return the columns of the
documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.langid import UNKNOWN, identify, learn_profiles
from tarmac.llm.mixing import mix_sources
from tarmac.llm.neardup import near_duplicates
from tarmac.llm.pieces import Vocabulary, encode_texts, model_path
from tarmac.llm.secrets import findings, redacted, scan
from tarmac.llm.tables import saved, settled, table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own in ``row``, as ids may be missing or repeat.

    They are written, so that every later step sees the same numbers.
    """
    return saved(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "numbered")


def _placed(docs: DataFrame) -> DataFrame:
    """The documents with their place in the stored table in ``row``; if they have none, they are numbered.

    A stored row is named by its file's hash and its number in the file, so it can be
    found again without a copy of the texts.
    """
    stored = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index")).alias("row")
    try:
        return docs.select(*COLUMNS, stored)
    except AnalysisException:
        return _numbered(docs)


def name_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language by its text; documents without a text or any letter go.

    Languages are learned from the labelled documents.  If there are none, the
    others stay with a null language.
    """
    known = identify(docs.where(F.col("text").rlike(r"\p{L}")), learn_profiles(docs))
    return known.withColumn("lang", F.nullif("lang_pred", F.lit(UNKNOWN))).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, one without id only if none has any."""
    rows = _placed(docs).withColumnRenamed("row", "place")

    def first_ones() -> DataFrame:
        numbered = saved(rows.withColumn("row", F.monotonically_increasing_id()), "numbered")
        groups = near_duplicates(numbered, id="row").select("row", "component_id")
        first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row", "place")).alias("first")
        return numbered.select("row", "doc_id", "place").join(groups, "row").groupBy("component_id").agg(first).select("first.place")

    return rows.join(settled(first_ones, "first-ones"), "place", "left_semi").select(COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts; every document stays."""
    found = findings(docs, scan(docs))
    clean = found.withColumn("text", redacted(F.col("text"), F.col("secrets")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source meets its target, in training order.

    The document that meets a target is cut after the words still wanted.
    """
    rows = _placed(docs)
    turns = mix_sources(rows, keep=["row"]).select("row", "size", F.inline("turns"))
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    cut = F.when(F.col("words") < F.col("size"), F.array_join(F.slice(words, 1, F.col("words").cast("int")), " ")).otherwise(F.col("text"))
    taken = rows.join(turns, "row").withColumn("text", cut).withColumn("n_chars", F.length("text").cast("long"))
    return taken.orderBy("position", "doc_id").select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into SentencePiece ids."""
    return encode_texts(docs, Vocabulary(model_path())).select("doc_id", "lang", "source", "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", name_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_by_source),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
