"""Headline numbers and rankings for any range of days, from daily summaries instead of posts.

Two small tables, saved once, answer every range exactly:

- counts: for each day, how many posts there are, and how many authors, hashtag pieces and places
  occur, parted by the day on which each occurred last before. One that occurs on several days of a
  range counts there once, on the first of them, which is the day whose last occurrence lies
  before the range. So distinct counts of any range are sums, and no ids have to be kept.
- values: for each ranking and day, the value of each name.

A ranking over a range needs few of its names. The k-th best value of a range is known from below:
the leaders of single days, summed over the range, give k names that good. Only names that reach
this bound in some range are ranked.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postscope.functions.text import hashtag_pieces
from postscope.operators.hashtags import extract_hashtags, extract_mentions
from postscope.operators.ranking import per_group_top_k
from postscope.operators.sentiment import sentiment_class

#: How many names each ranking has.
RANKINGS = {
    "top_languages": 5, "top_posters": 10, "top_reposters": 10, "top_active_users": 10,
    "top_users_by_likes": 10, "top_users_by_reposts": 10, "top_hashtags": 10, "top_mentions": 10,
}
METRICS = (
    "total_tweets", "total_unique_users", "total_unique_hashtags", "total_locations",
    "negative_comments_count", "neutral_comments_count", "positive_comments_count",
)


class DailySummaries(NamedTuple):
    """counts (result, day, before, value) and values (result, day, name, value)."""

    counts: DataFrame
    values: DataFrame


def daily_counts_by_last_use(clean: DataFrame, scored: DataFrame) -> DataFrame:
    """counts of DailySummaries; before is null for what has not occurred before, and for posts."""
    item = lambda result, value: F.struct(F.lit(result).alias("result"), value.alias("item"))
    pieces = F.transform(F.coalesce(hashtag_pieces(F.col("hashtags")), F.array().cast("array<string>")), lambda p: item("total_unique_hashtags", p))
    items = F.concat(F.array(item("total_unique_users", F.col("user_id_str")), item("total_locations", F.col("place_name"))), pieces)
    used = clean.select("day", F.inline(items)).groupBy("result", "item", "day").agg(F.lit(1).alias("once"))
    before = F.lag("day").over(Window.partitionBy("result", "item").orderBy("day"))
    distinct = used.withColumn("before", before).groupBy("result", "day", "before").agg(F.count("*").alias("value"))
    never = F.lit(None).cast("date").alias("before")
    posts = clean.groupBy("day").agg(F.count("*").alias("value")).select(F.lit("total_tweets").alias("result"), "day", never, "value")
    classes = scored.groupBy(F.concat(sentiment_class(F.col("sentiment")), F.lit("_comments_count")).alias("result"), "day").agg(F.count("*").alias("value"))
    return distinct.unionByName(posts).unionByName(classes.select("result", "day", never, "value"))


def daily_values(clean: DataFrame) -> DataFrame:
    """values of DailySummaries; a name without a row on a day is not ranked on it."""
    users = clean.groupBy("day", F.col("screen_name").alias("name")).agg(
        F.nullif(F.count_if(F.col("retweeted") == F.lit(False)), F.lit(0)).alias("top_posters"),
        F.nullif(F.count_if(F.col("retweeted") == F.lit(True)), F.lit(0)).alias("top_reposters"),
        F.count("*").alias("top_active_users"),
        F.sum(F.col("favorite_count").cast("bigint")).alias("top_users_by_likes"),
        F.sum(F.col("retweet_count").cast("bigint")).alias("top_users_by_reposts"),
    )
    ranked = users.unpivot(["day", "name"], [r for r in RANKINGS if r in users.columns], "result", "value").where("value is not null")
    others = {"top_languages": (clean, "lang"), "top_hashtags": (extract_hashtags(clean), "hashtag"), "top_mentions": (extract_mentions(clean), "mention")}
    for result, (rows, key) in others.items():
        counted = rows.groupBy("day", F.col(key).alias("name")).agg(F.count("*").alias("value"))
        ranked = ranked.unionByName(counted.withColumn("result", F.lit(result)))
    return ranked.select("result", "day", "name", "value")


def summarise_days(clean: DataFrame, scored: DataFrame) -> DailySummaries:
    """The daily summaries of clean posts and their scored originals."""
    return DailySummaries(daily_counts_by_last_use(clean, scored), daily_values(clean))


def _ranges(spark: SparkSession, results: tuple[str, ...], days: int) -> DataFrame:
    """Every range of day numbers, from 0 to days - 1, for every result."""
    every = F.explode(F.array(*map(F.lit, results))).alias("result")
    starts = spark.range(days).select(F.col("id").cast("int").alias("a"), every)
    return starts.select("result", "a", F.explode(F.sequence(F.col("a"), F.lit(days - 1))).alias("b"))


def metric_ranges(counts: DataFrame, first: dt.date, days: int) -> DataFrame:
    """result, a, b and value of the seven metrics for every range."""
    number = lambda day: F.date_diff(day, F.lit(first))
    inside = counts.select("result", "value", number(F.col("day")).alias("b"), number(F.col("before")).alias("last")).where((F.col("b") >= 0) & (F.col("b") < days))
    # what occurred last on day `last` is new on day b in the ranges that begin after it
    new = inside.select("result", "b", "value", F.explode(F.sequence(F.greatest(F.coalesce(F.col("last") + 1, F.lit(0)), F.lit(0)), F.col("b"))).alias("a"))
    added = new.groupBy("result", "a", "b").agg(F.sum("value").alias("value"))
    so_far = Window.partitionBy("result", "a").orderBy("b")
    every = _ranges(counts.sparkSession, METRICS, days).join(added, ["result", "a", "b"], "left")
    return every.select("result", "a", "b", F.sum(F.coalesce("value", F.lit(0))).over(so_far).alias("value"))


def _range_place(a: Column, b: Column, days: int) -> Column:
    """The place of the range a to b among all, ordered by a and b."""
    return (a * days - a * (a - 1) / 2 + b - a).cast("int")


def _in_ranges(uses: DataFrame, days: int) -> DataFrame:
    """result, name, a, b and value for every range in which a name has a row; uses has its days' values."""
    before = lambda i, part: F.aggregate(F.filter("uses", lambda u: u["day"] < i), F.lit(0).cast("long"), lambda total, u: total + part(u))
    totals = uses.select(
        "result", "name",
        F.transform(F.sequence(F.lit(0), F.lit(days)), lambda i: F.struct(before(i, lambda u: u["value"]).alias("value"), before(i, lambda u: F.lit(1).cast("long")).alias("rows"))).alias("until"),
    )
    starts = totals.select("*", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("a"))
    both = starts.select("*", F.explode(F.sequence(F.col("a"), F.lit(days - 1))).alias("b"))
    begin, end = F.get("until", F.col("a")), F.get("until", F.col("b") + 1)
    return both.where(end["rows"] > begin["rows"]).select("result", "name", "a", "b", (end["value"] - begin["value"]).alias("value"))


def _names_wanted(result: Column) -> Column:
    return F.create_map(*[F.lit(x) for pair in RANKINGS.items() for x in pair])[result]


def ranking_ranges(values: DataFrame, first: dt.date, days: int) -> DataFrame:
    """result, a, b, rank, name and value of the eight rankings for every range."""
    number = F.date_diff(F.col("day"), F.lit(first))
    inside = values.withColumn("day", number).where((F.col("day") >= 0) & (F.col("day") < days))
    most = max(RANKINGS.values())
    leaders = per_group_top_k(inside, ["result", "day"], "value", ["name"], most).select("result", "name").distinct()
    uses = F.array_sort(F.collect_list(F.struct("day", "value"))).alias("uses")
    led = _in_ranges(inside.join(leaders, ["result", "name"], "left_semi").groupBy("result", "name").agg(uses), days)
    # the bound of each range: the value of its k-th leader, or 0 if there are fewer
    kth = per_group_top_k(led, ["result", "a", "b"], "value", ["name"], most).where(F.col("rank") == _names_wanted(F.col("result")))
    every = _ranges(values.sparkSession, tuple(RANKINGS), days).join(kth.select("result", "a", "b", "value"), ["result", "a", "b"], "left")
    bound = F.struct("a", "b", F.coalesce("value", F.lit(0)).alias("value"))
    bounds = every.groupBy("result").agg(F.transform(F.array_sort(F.collect_list(bound)), lambda x: x["value"]).alias("bounds"))

    named = inside.groupBy("result", "name").agg(uses).join(F.broadcast(bounds), "result")  # one row for each ranking
    until = F.transform("uses", lambda u, i: F.struct(u["day"].alias("day"), u["value"].alias("value"), F.aggregate(F.slice("uses", F.lit(1), i + 1), F.lit(0).cast("long"), lambda t, x: t + x["value"]).alias("sum")))
    # a range's bound only grows with the range, so those from one day with a row to another suffice
    reaches = lambda x, y: (y["day"] >= x["day"]) & (y["sum"] - x["sum"] + x["value"] >= F.get("bounds", _range_place(x["day"], y["day"], days)))
    reached = named.withColumn("until", until).where(F.exists("until", lambda x: F.exists("until", lambda y: reaches(x, y))))
    within = _in_ranges(reached.select("result", "name", "uses"), days).join(F.broadcast(bounds), "result")
    close = within.where(F.col("value") >= F.get("bounds", _range_place(F.col("a"), F.col("b"), days))).drop("bounds")
    ranked = per_group_top_k(close, ["result", "a", "b"], "value", ["name"], most)
    return ranked.where(F.col("rank") <= _names_wanted(F.col("result"))).select("result", "a", "b", "rank", "name", "value")


def range_dashboard(summaries: DailySummaries, first: str | dt.date = "2020-10-01", last: str | dt.date = "2020-10-31") -> DataFrame:
    """All metrics and rankings for every range of days from first to last.

    Columns: first_day, last_day, result, rank, name and value. A metric has rank 1 and no name, and is 0
    where a range has no posts. Equal values are ranked by name. A reversed period has no ranges.
    """
    first, last = (dt.date.fromisoformat(str(d)) for d in (first, last))
    days = max((last - first).days + 1, 0)
    if not days:
        return summaries.values.sparkSession.createDataFrame([], "first_day date, last_day date, result string, rank int, name string, value bigint")
    metrics = metric_ranges(summaries.counts, first, days).select("result", "a", "b", F.lit(1).alias("rank"), F.lit(None).cast("string").alias("name"), "value")
    found = metrics.unionByName(ranking_ranges(summaries.values, first, days))
    day = lambda n: F.date_add(F.lit(first), F.col(n))
    return found.select(day("a").alias("first_day"), day("b").alias("last_day"), "result", "rank", "name", F.col("value").cast("bigint"))


def dashboard_of_range(summaries: DailySummaries, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """result, rank, name and value of all metrics and rankings for one range of days."""
    first, last = (F.lit(dt.date.fromisoformat(str(d))) for d in (first, last))
    inside = F.col("day").between(first, last)
    new = F.when(inside & (F.col("before").isNull() | (F.col("before") < first)), F.col("value"))
    names = summaries.counts.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, METRICS))).alias("result"))
    summed = summaries.counts.groupBy("result").agg(F.sum(new).alias("value"))
    metrics = names.join(summed, "result", "left").select("result", F.lit(1).alias("rank"), F.lit(None).cast("string").alias("name"), F.coalesce("value", F.lit(0)).cast("bigint").alias("value"))
    totals = summaries.values.where(inside).groupBy("result", "name").agg(F.sum("value").cast("bigint").alias("value"))
    ranked = per_group_top_k(totals, "result", "value", ["name"], max(RANKINGS.values())).where(F.col("rank") <= _names_wanted(F.col("result")))
    return metrics.unionByName(ranked.select("result", "rank", "name", "value"))
