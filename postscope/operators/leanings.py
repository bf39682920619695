"""Where accounts stand between two political camps.

Accounts that use a camp's hashtag in their own posts are placed by them. All others take their place
from the accounts that they repost and that repost them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.functions.text import hashtag_tags
from postscope.operators.search import originals
from postscope.operators.spreading import NEUTRAL, spread_values

FIRST_TAG, SECOND_TAG = "#VoteBlue", "#VoteRed"


def _with_reposted(clean: DataFrame) -> DataFrame:
    """Each post's author, id and reposted handle, which is '' where the text names none."""
    return clean.select("screen_name", "tweet_id", F.coalesce(F.regexp_extract("text", r"^RT @([A-Za-z0-9_]+): ", 1), F.lit("")).alias("reposted"))


def repost_links(clean: DataFrame) -> DataFrame:
    """(a, b, weight): how many different reposts there are between two accounts, in both directions together."""
    named = _with_reposted(clean).where("reposted <> '' and reposted <> screen_name")
    pairs = named.select(F.least("screen_name", "reposted").alias("a"), F.greatest("screen_name", "reposted").alias("b"), "tweet_id").distinct()
    return pairs.groupBy("a", "b").agg(F.count("*").cast("double").alias("weight"))


def tag_seeds(clean: DataFrame, first: str = FIRST_TAG, second: str = SECOND_TAG) -> DataFrame:
    """(node, value) of accounts whose originals carry either tag: the second tag's share of their uses.

    A post with both tags counts once for each; copies of a post count once.
    """
    uses = originals(clean).select("screen_name", "tweet_id", F.explode(F.array_distinct(hashtag_tags(F.col("hashtags"), fold_case=True))).alias("tag"))
    uses = uses.where(F.col("tag").isin(first.lower(), second.lower())).distinct()
    return uses.groupBy(F.col("screen_name").alias("node")).agg(F.avg((F.col("tag") == second.lower()).cast("double")).alias("value"))


def account_leanings(clean: DataFrame, links: DataFrame, first: str = FIRST_TAG, second: str = SECOND_TAG) -> DataFrame:
    """(handle, seed, score) for every author and reposted account; 0 is the first tag's camp, 1 the second's.

    links are those of repost_links. Accounts without tags and links stay in the middle.
    """
    posts = _with_reposted(clean)
    handles = posts.select(F.col("screen_name").alias("node")).union(posts.where("reposted <> ''").select("reposted")).distinct()
    seeds = tag_seeds(clean, first, second).checkpoint()
    placed = seeds.withColumn("seed", F.lit(True)).union(spread_values(links, seeds).withColumn("seed", F.lit(False)))
    return handles.join(placed, "node", "left").select(
        F.col("node").alias("handle"), F.coalesce("seed", F.lit(False)).alias("seed"), F.coalesce("value", F.lit(NEUTRAL)).alias("score")
    )


def share_across(links: DataFrame, leanings: DataFrame) -> float | None:
    """The share of reposts that link accounts on different sides of the middle; None without reposts."""
    side = leanings.select("handle", F.signum(F.col("score") - NEUTRAL).alias("side"))
    ends = links.join(side.toDF("a", "side_a"), "a").join(side.toDF("b", "side_b"), "b")
    return ends.agg(F.sum(F.when(F.col("side_a") * F.col("side_b") < 0, F.col("weight")).otherwise(0.0)) / F.sum("weight")).first()[0]
