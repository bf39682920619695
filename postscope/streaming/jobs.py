"""Streaming jobs: continuous cleaning and running aggregates as export files arrive.

Exactly-once across restarts comes from the checkpoint: the source records which files each
micro-batch read before it runs, aggregation state is versioned per batch, and every sink is
idempotent per batch. The clean table uses Spark's file sink, which commits a batch's files
atomically. Running aggregates run in update mode and hand each batch's changed rows to
foreachBatch, which writes them to a folder of the batch. A replayed batch writes the same rows to
another folder, and readers take one for each batch. The current result is, per key, the row of the latest batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postscope.files import finished_folders
from postscope.functions.text import hashtag_tags
from postscope.functions.timestamps import utc_instant
from postscope.operators import sentiment as N
from postscope.operators.cleaning import CLEAN_CTE, clean_posts
from postscope.operators.hashtags import TAGS_SQL
from postscope.schema import DEFAULT_MONTH

UPDATES = "updates"
SNAPSHOTS = "snapshots"
# Batches between snapshots of a running result; readers combine the latest snapshot with the
# batches after it, so reading stays bounded however long the stream runs.
COMPACT_EVERY = 50


def _clean_stream(raw: DataFrame, month: str = DEFAULT_MONTH, with_instant: bool = False) -> DataFrame:
    if with_instant:
        raw = raw.withColumn("posted_at", utc_instant(F.col("created_at")))
        return clean_posts(raw, month=month, extra_columns=("posted_at",))
    return clean_posts(raw, month=month)


def start_clean_posts(raw: DataFrame, output: str, checkpoint: str, month: str = DEFAULT_MONTH, **trigger) -> StreamingQuery:
    """Clean posts into a day-partitioned Parquet table, each row written exactly once."""
    clean = _clean_stream(raw, month)
    writer = (
        clean.writeStream.format("parquet")
        .partitionBy("day")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start(output)


def _batch_folders(spark: SparkSession, output: str, kind: str) -> dict[int, str]:
    """The folder of each batch of a kind; a replayed batch has several, of which the first finished counts."""
    found: dict[int, str] = {}
    for folder in finished_folders(spark, f"{output}/{kind}/batch=*/try=*"):
        found.setdefault(int(folder.split("/")[-2].removeprefix("batch=")), folder)
    return found


def _write_batch(rows: DataFrame, output: str, kind: str, batch_id: int) -> None:
    rows.write.parquet(f"{output}/{kind}/batch={batch_id}/try={uuid.uuid4().hex}")


def _write_first(spark: SparkSession, output: str, schema) -> None:
    """An empty batch before all others, so that a stream without input has an empty result."""
    if not _batch_folders(spark, output, UPDATES):
        _write_batch(spark.createDataFrame([], schema), output, UPDATES, -1)


def latest_snapshot(spark: SparkSession, output: str, before: int | None = None) -> int | None:
    """The batch up to which the newest complete snapshot reaches (below `before`), if any."""
    return max((batch for batch in _batch_folders(spark, output, SNAPSHOTS) if before is None or batch < before), default=None)


def _updates_since_snapshot(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """The latest snapshot's rows and those of the batches after it (up to `before`), with their batch."""
    upto = latest_snapshot(spark, output, before)
    later = [
        folder
        for batch, folder in _batch_folders(spark, output, UPDATES).items()
        if (before is None or batch <= before) and (upto is None or batch > upto)
    ]
    rows = [spark.read.option("basePath", f"{output}/{UPDATES}").parquet(*later)] if later else []
    if upto is not None:
        folder = _batch_folders(spark, output, SNAPSHOTS)[upto]
        rows.append(spark.read.option("basePath", f"{output}/{SNAPSHOTS}").parquet(folder))
    return rows[0].unionByName(rows[-1]).drop("try") if len(rows) > 1 else rows[0].drop("try")


def current_rows(spark: SparkSession, output: str, keys: list[str], upto: int | None = None) -> DataFrame:
    """Per key, the row of the latest batch that changed it; combined map-side with max_by.

    With upto, only batches up to it count and only snapshots older than it are used.
    """
    updates = _updates_since_snapshot(spark, output, upto)
    values = [c for c in updates.columns if c not in keys and c != "batch"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def summed_rows(spark: SparkSession, output: str, keys: list[str], upto: int | None = None) -> DataFrame:
    """Per key, the sum of every batch's partial values (up to batch upto when given)."""
    updates = _updates_since_snapshot(spark, output, upto)
    values = [c for c in updates.columns if c not in keys and c != "batch"]
    return updates.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])


def write_snapshot(spark: SparkSession, output: str, upto: int, rows: DataFrame) -> None:
    """Store the result up to batch `upto`; a replay of that batch writes the same rows again."""
    _write_batch(rows, output, SNAPSHOTS, upto)


def _start_updates(
    agg: DataFrame, output: str, checkpoint: str, keys: list[str], compact_every: int = COMPACT_EVERY, **trigger
) -> StreamingQuery:
    """Run an update-mode aggregate, writing each batch's changed rows to output/updates/batch=N/try=*.

    Every compact_every batches the current result is also stored as a snapshot.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, output, UPDATES, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            spark = batch.sparkSession
            write_snapshot(spark, output, batch_id, current_rows(spark, output, keys, upto=batch_id))

    _write_first(agg.sparkSession, output, agg.schema)
    return (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def daily_counts_aggregate(raw: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    return _clean_stream(raw, month).groupBy(F.col("day").alias("date")).agg(
        F.count(F.lit(1)).alias("total_tweets")
    )


def hourly_hashtags_aggregate(raw: DataFrame, month: str = DEFAULT_MONTH, watermark: str | None = None) -> DataFrame:
    """Tag occurrences per hour of posting, over rows whose original time was valid, read as UTC.

    Without a watermark every hour stays open, so late rows count whenever they arrive; the
    state holds one row per (hour, tag).
    """
    clean = _clean_stream(raw, month, with_instant=True).filter(F.col("posted_at").isNotNull())
    if watermark:
        clean = clean.withWatermark("posted_at", watermark)
    tags = clean.select("posted_at", F.explode(hashtag_tags(F.col("hashtags"))).alias("hashtag"))
    return tags.groupBy(F.window("posted_at", "1 hour").alias("w"), "hashtag").agg(
        F.count(F.lit(1)).alias("occurrences")
    ).select(F.col("w.start").alias("window_start"), "hashtag", "occurrences")


def user_activity_aggregate(raw: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    return _clean_stream(raw, month).groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("retweeted") == F.lit(False)).alias("originals"),
        F.count_if(F.col("retweeted") == F.lit(True)).alias("reposts"),
        F.sum(F.col("favorite_count").cast("bigint")).alias("likes"),
    )


def start_daily_counts(raw: DataFrame, output: str, checkpoint: str, compact_every: int = COMPACT_EVERY, **trigger) -> StreamingQuery:
    return _start_updates(daily_counts_aggregate(raw), output, checkpoint, ["date"], compact_every, **trigger)


def start_hourly_hashtags(raw: DataFrame, output: str, checkpoint: str, compact_every: int = COMPACT_EVERY, **trigger) -> StreamingQuery:
    return _start_updates(
        hourly_hashtags_aggregate(raw), output, checkpoint, ["window_start", "hashtag"], compact_every, **trigger
    )


def start_user_activity(raw: DataFrame, output: str, checkpoint: str, compact_every: int = COMPACT_EVERY, **trigger) -> StreamingQuery:
    return _start_updates(user_activity_aggregate(raw), output, checkpoint, ["screen_name"], compact_every, **trigger)


def daily_counts_result(spark: SparkSession, output: str) -> DataFrame:
    return current_rows(spark, output, ["date"]).select("date", "total_tweets")


def hourly_hashtags_result(spark: SparkSession, output: str) -> DataFrame:
    return current_rows(spark, output, ["window_start", "hashtag"]).select("window_start", "hashtag", "occurrences")


def trending_hashtags_result(spark: SparkSession, output: str, k: int = 5) -> DataFrame:
    """Per hour, the k tags with most occurrences, ties by tag, from the current hourly counts."""
    from postscope.operators.ranking import per_group_top_k

    counts = hourly_hashtags_result(spark, output)
    ranked = per_group_top_k(counts, "window_start", "occurrences", ["hashtag"], k)
    return ranked.select("window_start", "rank", "hashtag", "occurrences")


def user_activity_result(spark: SparkSession, output: str) -> DataFrame:
    return current_rows(spark, output, ["screen_name"]).select("screen_name", "posts", "originals", "reposts", "likes")


def start_sentiment_hourly(
    raw: DataFrame,
    lexicon: DataFrame,
    modifiers: DataFrame,
    output: str,
    checkpoint: str,
    month: str = DEFAULT_MONTH,
    compact_every: int = COMPACT_EVERY,
    **trigger,
) -> StreamingQuery:
    """Hourly count and sentiment sum of scored originals with a valid original time.

    Each batch is scored with the batch sentiment job and written as per-hour partial sums
    under output/updates/batch=N; the result adds the partials of all batches.
    """
    clean = _clean_stream(raw, month, with_instant=True).filter(F.col("posted_at").isNotNull())

    def sink(batch: DataFrame, batch_id: int) -> None:
        scored = N.score_sentiment(N.prepare_sentiment_text(batch), lexicon, modifiers)
        partial = scored.groupBy(F.window("posted_at", "1 hour").start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("posts"),
            F.sum(F.col("sentiment").cast("decimal(20,4)")).alias("sentiment_sum"),
        )
        _write_batch(partial, output, UPDATES, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            spark = batch.sparkSession
            write_snapshot(spark, output, batch_id, summed_rows(spark, output, ["window_start"], upto=batch_id))

    _write_first(raw.sparkSession, output, "window_start timestamp, posts long, sentiment_sum decimal(30,4)")
    return (
        clean.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def sentiment_hourly_result(spark: SparkSession, output: str) -> DataFrame:
    sums = summed_rows(spark, output, ["window_start"])
    return sums.select(
        "window_start",
        F.col("posts").cast("bigint").alias("posts"),
        (F.col("sentiment_sum").cast("double") / F.col("posts")).alias("mean_sentiment"),
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an availableNow trigger, re-raising its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc



# Reference SQL for DuckDB: the final result of each stream equals a batch query.

STREAM_USER_ACTIVITY_SQL = CLEAN_CTE + (
    "SELECT screen_name, count(*)::BIGINT AS posts, count(*) FILTER (WHERE retweeted = false)::BIGINT AS originals,"
    " count(*) FILTER (WHERE retweeted = true)::BIGINT AS reposts, sum(favorite_count)::BIGINT AS likes"
    " FROM clean GROUP BY screen_name"
)
_HOURLY_TAGS = (
    "WITH raw AS (SELECT *, CASE WHEN coalesce(regexp_full_match(created_at,"
    " '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), false) THEN try_strptime(created_at,"
    " '%Y-%m-%d %H:%M:%S') END AS posted_at FROM posts"
    " WHERE coalesce(regexp_full_match(lang, '[a-z]{2}'), false) AND text IS NOT NULL AND place_name IS NOT NULL),"
    f" hourly AS (SELECT date_trunc('hour', posted_at) AS window_start, hashtag, count(*)::BIGINT AS occurrences"
    f" FROM (SELECT posted_at, unnest({TAGS_SQL}) AS hashtag FROM raw WHERE posted_at IS NOT NULL"
    " AND hashtags IS NOT NULL) GROUP BY 1, 2)\n"
)
STREAM_HOURLY_HASHTAGS_SQL = _HOURLY_TAGS + "SELECT * FROM hourly"
STREAM_TRENDING_HASHTAGS_SQL = _HOURLY_TAGS + (
    "SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY occurrences DESC, hashtag)"
    " AS INT) AS rank, hashtag, occurrences FROM hourly"
    " QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY occurrences DESC, hashtag) <= 5"
)
