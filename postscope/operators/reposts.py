"""Which original each repost belongs to, how originals spread, and who reposts in concert.

A repost's text is 'RT @handle: ' and a copy of the original's text, possibly cut and closed with
an ellipsis. Cut copies are found by equality too: originals are keyed by their beginnings of just
those lengths to which their author's posts were cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.functions.timestamps import utc_instant
from postscope.operators.cleaning import KNOWN_TIMES_CTE
from postscope.operators.components import connected_components
from postscope.workspace import fresh_dir

PREFIX = r"^RT @([A-Za-z0-9_]+): "
WHOLE = -1  # stands for the length of a copy that is not cut


def link_reposts(clean: DataFrame) -> DataFrame:
    """One row per repost: tweet_id, screen_name, seconds, author and original_id.

    original_id is the smallest id of the author's originals with a fitting text, or null. seconds is
    the post's time, null when created_at is.
    """
    seconds = F.unix_seconds(utc_instant(F.col("created_at")))
    reposts = clean.where(F.col("text").rlike(PREFIX)).select("tweet_id", "screen_name", seconds.alias("seconds"), "text", F.regexp_extract("text", PREFIX, 1).alias("author"))
    body = F.substring("text", F.length("author") + 7, F.length("text"))
    stem = F.when(body.endswith("…"), F.substring(body, F.lit(1), F.length(body) - 1))
    keyed = reposts.select("tweet_id", "screen_name", "seconds", "author", F.md5(body).alias("whole"), F.length(stem).alias("size"), F.md5(stem).alias("start"))

    cuts = keyed.groupBy("author").agg(F.collect_set("size").alias("sizes"))  # no more than a text has characters
    texts = clean.where("retweeted = false").select("tweet_id", "text", F.col("screen_name").alias("author")).join(cuts, "author")
    starts = F.transform(
        F.filter("sizes", lambda n: n <= F.length("text")),
        lambda n: F.struct(n.alias("size"), F.md5(F.substring(F.col("text"), F.lit(1), n)).alias("start")),
    )
    every = F.concat(starts, F.array(F.struct(F.lit(WHOLE).alias("size"), F.md5("text").alias("start"))))
    fits = texts.select("author", "tweet_id", F.inline(every)).groupBy("author", "size", "start").agg(F.min("tweet_id").alias("id"))
    same = fits.where(F.col("size") == WHOLE).select("author", F.col("start").alias("whole"), F.col("id").alias("same_id"))
    begun = fits.where(F.col("size") != WHOLE).withColumnRenamed("id", "begun_id")
    found = keyed.join(same, ["author", "whole"], "left").join(begun, ["author", "size", "start"], "left")
    return found.select("tweet_id", "screen_name", "seconds", "author", F.least("same_id", "begun_id").alias("original_id"))


def count_orphans(linked: DataFrame) -> int:
    """Reposts, by id, whose original is not in the data."""
    return linked.where("original_id is null").agg(F.count_distinct("tweet_id")).first()[0]


def repost_cascades(clean: DataFrame, linked: DataFrame) -> DataFrame:
    """Per original: its reposts, their authors, and seconds to the first and to half of them.

    linked comes from link_reposts. An original without reposts has counts of 0; delays are null
    where a time is unknown.
    """
    posts = linked.where("original_id is not null").groupBy("original_id", "author", "tweet_id").agg(F.min("seconds").alias("seconds"))
    spread = posts.groupBy("original_id", "author").agg(
        F.count("*").alias("reposts"), F.min("seconds").alias("first"), F.expr("percentile_disc(0.5) within group (order by seconds)").cast("long").alias("half")
    )
    people = linked.where("original_id is not null").groupBy("original_id", "author").agg(F.count_distinct("screen_name").alias("reposters"))
    found = spread.join(people, ["original_id", "author"]).withColumnsRenamed({"original_id": "tweet_id", "author": "screen_name"})
    own = clean.where("retweeted = false").groupBy("tweet_id", "screen_name").agg(F.min(F.unix_seconds(utc_instant(F.col("created_at")))).alias("posted"))
    zero = F.lit(0).cast("long")
    return own.join(found, ["tweet_id", "screen_name"], "left").select(
        "tweet_id",
        "screen_name",
        F.coalesce("reposts", zero).alias("reposts"),
        F.coalesce("reposters", zero).alias("reposters"),
        (F.col("first") - F.col("posted")).alias("first_delay"),
        (F.col("half") - F.col("posted")).alias("half_delay"),
    )


def coordinated_reposters(linked: DataFrame, window: int = 300, least: int = 2) -> DataFrame:
    """Handles that repost the same originals within `window` seconds of each other, in groups.

    Two handles are linked when they did so for at least `least` originals; a group is what links
    connect. Handles with fewer originals than that are left out first, as they can have no link.
    Reposts are matched within slots of the window's length, so only those close in time meet.
    """
    acts = linked.where("original_id is not null and seconds is not null").select(F.struct("original_id", "author").alias("post"), "screen_name", "seconds").distinct()
    busy = acts.groupBy("screen_name").agg(F.count_distinct("post").alias("n")).where(F.col("n") >= least).select("screen_name")
    acts = acts.join(busy, "screen_name", "left_semi").withColumn("slot", F.floor(F.col("seconds") / max(1, window)))
    one = acts.withColumnsRenamed({"screen_name": "a", "seconds": "at"})
    other = acts.select("post", F.col("screen_name").alias("b"), F.col("seconds").alias("bt"), F.explode(F.array(F.col("slot") - 1, "slot", F.col("slot") + 1)).alias("slot"))
    near = one.join(other, ["post", "slot"]).where((F.col("a") < F.col("b")) & (F.abs(F.col("at") - F.col("bt")) <= window))
    pairs = near.groupBy("a", "b").agg(F.collect_set("post").alias("posts")).where(F.size("posts") >= least)
    path = fresh_dir(linked.sparkSession, "coordinated")
    pairs.write.parquet(path)
    pairs = linked.sparkSession.read.parquet(path)

    groups = connected_components(pairs).select(F.col("node").alias("screen_name"), F.col("component").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    sides = pairs.select(F.col("a").alias("screen_name"), "posts").union(pairs.select("b", "posts"))
    partners = sides.groupBy("screen_name").agg(F.count("*").alias("partners"))
    shared = sides.select("screen_name", F.explode("posts").alias("post")).groupBy("screen_name").agg(F.count_distinct("post").alias("shared_posts"))
    return groups.join(sizes, "group_id").join(partners, "screen_name").join(shared, "screen_name").select("screen_name", "group_id", "group_size", "partners", "shared_posts")


# Reference SQL for DuckDB: each repost compared with all originals of its author.
REPOST_CASCADES_SQL = KNOWN_TIMES_CTE[:-1] + (
    ", timed AS (SELECT *, epoch(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'))::BIGINT AS t FROM clean),"
    " originals AS (SELECT tweet_id, screen_name, min(t) AS t FROM timed WHERE retweeted = false GROUP BY ALL),"
    " texts AS (SELECT DISTINCT tweet_id, screen_name, text FROM clean WHERE retweeted = false),"
    " copies AS (SELECT tweet_id, screen_name, t, regexp_extract(text, '^RT @([A-Za-z0-9_]+): ', 1) AS h,"
    " substr(text, length(regexp_extract(text, '^RT @[A-Za-z0-9_]+: ')) + 1) AS b FROM timed"
    " WHERE regexp_matches(text, '^RT @[A-Za-z0-9_]+: ')),"
    " fits AS (SELECT c.h, c.b, min(o.tweet_id) AS id FROM (SELECT DISTINCT h, b FROM copies) c JOIN texts o ON o.screen_name = c.h"
    " AND (o.text = c.b OR (ends_with(c.b, '…') AND starts_with(o.text, left(c.b, length(c.b) - 1)))) GROUP BY ALL),"
    " linked AS (SELECT f.id, f.h, c.tweet_id, c.screen_name, c.t FROM copies c JOIN fits f ON f.h = c.h AND f.b = c.b),"
    " posts_ AS (SELECT id, h, tweet_id, min(t) AS t FROM linked GROUP BY ALL),"
    " spread AS (SELECT id, h, count(*) AS reposts, min(t) AS first_t, quantile_disc(t, 0.5) AS half_t FROM posts_ GROUP BY ALL),"
    " people AS (SELECT id, h, count(DISTINCT screen_name) AS reposters FROM linked GROUP BY ALL)\n"
    "SELECT o.tweet_id, o.screen_name, coalesce(s.reposts, 0)::BIGINT AS reposts, coalesce(p.reposters, 0)::BIGINT AS reposters,"
    " s.first_t - o.t AS first_delay, s.half_t - o.t AS half_delay FROM originals o LEFT JOIN spread s ON s.id = o.tweet_id"
    " AND s.h = o.screen_name LEFT JOIN people p ON p.id = o.tweet_id AND p.h = o.screen_name"
)
