"""Sets of hashtags, of any size, that posts keep using together.

Only complete sets are searched: those to which no tag can be added without losing a post. A list of
thirty tags that reposts copy is one such set, while it has a billion parts. From each complete set
the search goes on with every later tag; what all posts with that tag share is the next complete
set. It is kept only if no earlier tag came in with it, so each set is found once, from one other.

Every step extends all sets found by the step before, as joins and sums over the different tag lists
of posts, each with its number of posts. The steps are as many as the longest chain of such sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.functions.text import hashtag_tags
from postscope.workspace import fresh_dir


def hashtag_sets(df: DataFrame, min_posts: int = 10) -> DataFrame:
    """Complete sets of two or more tags that at least min_posts posts have: (tags, size, posts).

    A set is complete if no further tag is in all of its posts. tags is in ascending order, joined by
    spaces; a tag twice in a post counts once, and case counts. Each step is written to the shared folder.
    """
    if min_posts < 1:
        raise ValueError("min_posts must be at least 1")
    spark, folder = df.sparkSession, fresh_dir(df.sparkSession, "tag-sets")
    tags = F.array_sort(F.array_distinct(hashtag_tags(F.col("hashtags"))))
    df.select(tags.alias("tags")).where(F.size("tags") > 0).groupBy("tags").agg(F.count("*").alias("n")).write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")
    # Rare tags are in no frequent set. Without them, far fewer lists differ.
    each = lists.select(F.xxhash64("tags").alias("list"), "n", F.explode("tags").alias("tag"))
    common = each.groupBy("tag").agg(F.sum("n").alias("uses")).where(F.col("uses") >= min_posts).select("tag")
    kept = each.join(common, "tag").groupBy("list", "n").agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    start = kept.groupBy("tags").agg(F.sum("n").alias("n"))
    start.select(F.array().cast("array<string>").alias("base"), F.lit("").alias("last"), "tags", "n").write.parquet(f"{folder}/step=0")
    step = 0
    while True:
        held = spark.read.parquet(f"{folder}/step={step}")
        later = F.filter("tags", lambda tag: (tag > F.col("last")) & ~F.array_contains("base", tag))
        longer = held.select("base", "tags", "n", F.explode(later).alias("next"))
        # A tag belongs to the next complete set if it is in as many of its posts as the tag that led there.
        shared = (
            longer.select("base", "next", "n", F.explode(F.array_except("tags", "base")).alias("tag"))
            .groupBy("base", "next", "tag").agg(F.sum("n").alias("posts")).where(F.col("posts") >= min_posts)
        )
        led = shared.where("tag = next").select("base", "next", "posts")
        added = shared.join(led, ["base", "next", "posts"]).groupBy("base", "next", "posts").agg(F.array_sort(F.collect_list("tag")).alias("added"))
        found = added.where(F.col("added")[0] == F.col("next"))
        found.select("base", "next", F.array_sort(F.concat("base", "added")).alias("tag_set"), "posts").write.parquet(f"{folder}/found={step}")
        found = spark.read.parquet(f"{folder}/found={step}")
        if found.isEmpty():
            break
        step += 1
        longer.join(found, ["base", "next"]).select(F.col("tag_set").alias("base"), F.col("next").alias("last"), "tags", "n").write.parquet(f"{folder}/step={step}")
    every = spark.read.parquet(*[f"{folder}/found={k}" for k in range(step + 1)])
    return every.where(F.size("tag_set") > 1).select(F.array_join("tag_set", " ").alias("tags"), F.size("tag_set").alias("size"), "posts")
