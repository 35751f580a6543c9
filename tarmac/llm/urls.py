"""URL filters: a blocked Bloom filter in front of an exact join with the listed URLs.

A listed URL is a host and a path.  It covers its host and all subdomains; a
path that ends in ``/`` covers everything below it, any other one only itself.
A URL thus has a few candidates (ends of its host with beginnings of its path).
The filter, one 64-bit word per block, turns most of them away; those it passes
are joined with the list itself, which removes the false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in the filter.  It is broadcast, so this bounds what every executor gets (16 bytes a word).
BLOCKS = 1 << 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path without query and fragment; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    known = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(known, pattern, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.regexp_extract(known, pattern, 2)


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int")


def _bits(key: Column) -> Column:
    """Four bits of a word, taken from a second hash."""
    h = F.xxhash64(key, F.lit(1))
    bit = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, 6 * i).bitwiseAND(63).cast("int")) for i in range(4)]
    return bit[0].bitwiseOR(bit[1]).bitwiseOR(bit[2]).bitwiseOR(bit[3])


def judge_urls(pages: DataFrame, listed: DataFrame, otherwise: str = "allow", url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages``.

    ``listed`` has host, path and verdict (allow or block).  The longest listed
    URL that covers a page decides; ``block`` wins if it is listed twice.  Pages
    that none covers, null URLs among them, get ``otherwise`` and a null rule.
    """
    rules = listed.groupBy(F.concat("host", "path").alias("rule")).agg(
        F.max("verdict").alias("verdict"), F.max(F.size(F.split("host", r"\."))).alias("labels"), F.max(F.size(F.split("path", "/"))).alias("steps"))
    deepest = rules.agg(F.coalesce(F.max("labels"), F.lit(0)), F.coalesce(F.max("steps"), F.lit(0))).first()
    bloom = rules.groupBy(_block(F.col("rule")).alias("block")).agg(F.bit_or(_bits(F.col("rule"))).alias("word"))

    host, path = host_and_path(F.col(url))
    named = pages.withColumns({"host": host, "path": path})
    labels, steps = F.split("host", r"\."), F.split("path", "/")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(1, deepest[0])))), lambda k: F.array_join(F.slice(labels, -k, k), "."))
    below = F.when(F.size(steps) > 1, F.transform(F.sequence(F.lit(1), F.least(F.size(steps) - 1, F.lit(max(1, deepest[1])))),
                                                  lambda k: F.concat(F.array_join(F.slice(steps, 1, k), "/"), F.lit("/"))))
    paths = F.array_distinct(F.concat(F.array("path"), F.coalesce(below, F.array().cast("array<string>"))))
    tried = (named.select("host", "path").distinct().where("host <> ''")
             .select("host", "path", F.explode(F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))).alias("rule")))
    possible = (tried.withColumn("block", _block(F.col("rule"))).join(F.broadcast(bloom), "block")
                .where(F.col("word").bitwiseAND(_bits(F.col("rule"))) == _bits(F.col("rule"))))
    fits = (possible.join(rules.select("rule", "verdict"), "rule").groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best")))
    return (named.join(fits, ["host", "path"], "left")
            .select(*(named[c] for c in pages.columns if c not in ("host", "path", "rule", "verdict")), "host", "path",
                    F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
