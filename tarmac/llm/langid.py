"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent character n-grams.  A
text's own list is compared with each profile: every n-gram counts how many
places it is out of place, and the closest profile names the language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: N-grams in a profile, and the longest n-gram in characters.
PLACES = 300
LONGEST = 3
UNKNOWN = "und"
#: A language's n-grams are sorted together once there are this many.
TOGETHER = 1 << 20


class Profiles(NamedTuple):
    """Per language its n-grams, sorted by code, and the place of each in the profile."""

    langs: list[str]
    grams: list[np.ndarray]
    places: list[np.ndarray]


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _grams(text: str) -> np.ndarray:
    """Codes of all n-grams of the letters, with one space between and around words."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    chars = np.where(_letters()[chars], chars, 32)
    chars = chars[np.append(True, (chars[1:] != 32) | (chars[:-1] != 32))]
    if len(chars) < 3:
        return chars[:0]
    found, code = [chars[chars != 32]], chars
    for n in range(1, LONGEST):
        code = (code[:-1] << 21) | chars[n:]
        found.append(code)
    return np.concatenate(found)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the n-grams of each language in a partition, a few texts at a time."""
    counts: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    waiting: dict[str, list[np.ndarray]] = {}
    held: Counter[str] = Counter()

    def merge(lang: str) -> None:
        known, count = counts.get(lang, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
        gram, more = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
        both, at = np.unique(np.concatenate([known, gram]), return_inverse=True)
        counts[lang] = both, np.bincount(at, np.concatenate([count, more]), len(both)).astype(np.int64)

    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1)):
            name = lang.as_py()
            grams = _grams(text.as_py())
            waiting.setdefault(name, []).append(grams)
            held[name] += len(grams)
            if held[name] >= TOGETHER:
                merge(name)
                held[name] = 0
    for lang in list(waiting):
        merge(lang)
    for lang, (gram, count) in counts.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(count)], ["lang", "gram", "count"])


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Profiles:
    """Learn one profile for each value of ``lang``; rows without text or language are passed over.

    N-grams are counted over all rows where the rows are.  Only the finished
    profiles, ``PLACES`` n-grams for each language, come to the driver.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = rows.mapInArrow(_count, "lang string, gram long, count long").groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    # Stated by the row number itself, the limit already applies where the counts are.
    top = counts.withColumn("row", F.row_number().over(order)).where(F.col("row") <= PLACES).withColumn("place", F.col("row") - 1).toPandas()
    parts = [(name, part.sort_values("gram")) for name, part in top.groupby("lang", sort=True)]
    return Profiles([name for name, _ in parts], [p["gram"].to_numpy() for _, p in parts], [p["place"].to_numpy() for _, p in parts])


def closest(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The language whose profile is the least out of place, and how close it is (0 to 1)."""
    grams = _grams(text) if text and profiles.langs else np.zeros(0, np.int64)
    if not len(grams):
        return UNKNOWN, 0.0
    gram, count = np.unique(grams, return_counts=True)
    own = gram[np.lexsort((gram, -count))[:PLACES]]
    place = np.arange(len(own))
    apart = []
    for known, places in zip(profiles.grams, profiles.places):
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        apart.append(np.where(known[at] == own, np.abs(places[at] - place), PLACES).sum())
    best = int(np.argmin(apart))
    return profiles.langs[best], 1 - float(apart[best]) / (PLACES * len(own))


def identify(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """Add lang_pred and score to every row of ``docs``, judged by its text alone.

    A null text and one without letters get ``und`` and 0, as does every text if
    no language was learned.  Equal distances go to the first language by name.
    """
    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def guess(texts: pa.Array) -> pa.Array:
        found = [closest(t.as_py(), profiles) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    keep = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("_guess", guess(F.col(text))).select(*keep, "_guess.lang_pred", "_guess.score")
