"""Judging page URLs against lists of URL prefixes.

A listed entry is a host and a path, such as example.com/en/: it fits that host and all its
subdomains when the page's path starts with the entry's. Every page URL has a handful of keys
that could be listed (each parent domain with each listed path length). A blocked Bloom filter of
the listed keys passes the possible hits, and a hash join with the list removes false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BITS_PER_KEY = 16
#: The filter has 64-bit blocks; beyond this many (8 MB) it only lets more false positives through.
MOST_BLOCKS = 1 << 20


def _after_scheme(url: Column) -> Column:
    """What follows the first ://; null without one."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def url_host(url: Column) -> Column:
    """What follows the first :// up to a slash, ?, # or the end, A-Z in lower case; else ''."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ?, # or the end; '' without a host."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def url_list(spark: SparkSession, entries: Sequence[tuple[str, str]], is_rule: bool) -> DataFrame:
    """A list of (verdict, entry) pairs as rows: entry (host and path), verdict, is_rule."""
    rows = [F.struct(F.lit(entry).alias("entry"), F.lit(verdict).alias("verdict")) for verdict, entry in entries]
    return spark.range(1).select(F.inline(F.array(*rows))).withColumn("is_rule", F.lit(is_rule))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _mask(key: Column) -> Column:
    """Four of a block's 64 bits, from a second hash."""
    second = F.xxhash64(F.lit("mask"), key)
    places = [F.shiftright(second, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(4)]
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def bloom_words(listed: DataFrame, blocks: int) -> DataFrame:
    """One row with the filter: an array of 64-bit blocks over the column entry."""
    set_blocks = listed.groupBy(_block(F.col("entry"), blocks).alias("block")).agg(F.bit_or(_mask(F.col("entry"))).alias("word"))
    every = listed.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"))
    filled = every.join(set_blocks, "block", "left").select("block", F.coalesce("word", F.lit(0).cast("long")).alias("word"))
    ordered = F.array_sort(F.collect_list(F.struct("block", "word")))
    return filled.agg(ordered.getField("word").alias("words"))


def judge_urls(pages: DataFrame, listed: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule, verdict and listed (the other entry that fits) per page.

    listed has entry, verdict and is_rule. The longest fitting rule decides; without one, the
    longest other entry; without either, default. Of equal entries the smallest verdict decides
    (allow before block). A null or relative URL has an empty host and path and gets the default,
    and repeated pages are each judged. An empty list leaves every page at the default.
    """
    entries = listed.where("entry is not null").groupBy("entry", "is_rule").agg(F.min("verdict").alias("verdict"))
    n = entries.count()
    path_length = F.length("entry") - F.length(F.substring_index("entry", "/", 1))
    lengths = [r[0] for r in entries.select(path_length).distinct().collect()]  # at most as many as a URL has characters
    blocks = 1 << max(0, min(MOST_BLOCKS, n * BITS_PER_KEY // 64 + 1) - 1).bit_length()

    places = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.", -1)
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(
        F.filter(F.array(*[F.lit(x) for x in lengths]).cast("array<int>"), lambda x: x <= F.length("path")),
        lambda x: F.substring(F.col("path"), F.lit(1), x),
    )
    keys = (
        places.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(parents).alias("parent"), prefixes.alias("prefixes"))
        .select("host", "path", F.explode(F.transform("prefixes", lambda prefix: F.concat("parent", prefix))).alias("entry"))
    )
    word = F.get(bloom_words(entries, blocks).scalar(), _block(F.col("entry"), blocks))
    possible = keys.where(word.bitwiseAND(_mask(F.col("entry"))) == _mask(F.col("entry")))
    hit = F.struct(F.length("entry").alias("n"), "entry", "verdict")
    found = (
        possible.join(entries, "entry")
        .groupBy("host", "path")
        .agg(F.max(F.when(F.col("is_rule"), hit)).alias("by_rule"), F.max(F.when(~F.col("is_rule"), hit)).alias("by_list"))
    )
    return places.join(found, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("by_rule.entry").alias("rule"),
        F.coalesce("by_rule.verdict", "by_list.verdict", F.lit(default)).alias("verdict"),
        F.col("by_list.entry").alias("listed"),
    )
