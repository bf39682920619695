"""Audits of raw export files: what cleaning removes, per-file defects and repeated posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postscope.functions.timestamps import day_of, file_date, is_valid_timestamp
from postscope.operators.cleaning import keep_condition, valid_language
from postscope.schema import DEFAULT_MONTH, RAW_COLUMNS


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Per source file, the rows read and the rows that survive cleaning."""
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(keep_condition(raw)).alias("rows_kept"),
    )


def ingest_quality_report(raw: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Per source file, counts of each defect cleaning repairs or removes."""
    created = F.col("created_at")
    valid = is_valid_timestamp(created)
    fday = file_date(F.col("source_file"), month)
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~valid).alias("bad_time"),
        F.count_if(F.col("text").isNull()).alias("no_text"),
        F.count_if(~valid_language(F.col("lang"))).alias("bad_lang"),
        F.count_if(F.col("place_name").isNull()).alias("no_place"),
        F.count_if(F.col("retweet_count").isNull()).alias("null_reposts"),
        F.count_if(F.col("favorite_count").isNull()).alias("null_likes"),
        F.count_if(
            F.coalesce(F.col("text").contains("RT @"), F.lit(False))
            & ~F.coalesce(F.col("retweeted"), F.lit(False))
        ).alias("flag_fixed"),
        F.count_if(valid & (day_of(created) != fday)).alias("late"),
    )


def dedup_posts(raw: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns, nulls equal.

    Exact copies mostly sit in the same file, so map-side deduplication removes most of them
    before the shuffle.
    """
    return raw.select(*RAW_COLUMNS).distinct()


def row_hash(columns: list[str]) -> list[Column]:
    """A 128-bit identity of a row: two 64-bit hashes over every value and its null flag.

    The null flags keep (a, null) and (null, a) apart, which a hash skipping nulls would merge.
    """
    parts = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit("r1"), *parts).alias("h1"), F.xxhash64(F.lit("r2"), *parts).alias("h2")]


def duplicate_posts_report(raw: DataFrame) -> DataFrame:
    """Post ids occurring in two or more rows, with copies, distinct versions and files.

    Three grouped steps, each combined map-side: distinct rows, then per (id, file), then per id.
    Rows are compared by a 128-bit hash of all columns, so a shuffle moves about 40 bytes per
    row rather than whole posts. A version differs in some column, and source_file is a column,
    so versions add up over files.
    """
    keyed = raw.select("tweet_id", "source_file", *row_hash(RAW_COLUMNS))
    versions = keyed.groupBy("tweet_id", "source_file", "h1", "h2").agg(F.count(F.lit(1)).alias("n"))
    per_file = versions.groupBy("tweet_id", "source_file").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    per_id = per_file.groupBy("tweet_id").agg(
        F.sum("copies").cast("bigint").alias("copies"),
        F.sum("versions").cast("bigint").alias("versions"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
    )
    return per_id.filter(F.col("copies") >= 2)


# Reference SQL for DuckDB over the raw `posts` view.
_VALID_TIME_SQL = (
    "(coalesce(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), false)"
    " AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
)
_FILE_DAY_SQL = (
    "CASE WHEN regexp_full_match(split_part(source_file, '_', 3), '[0-9]{1,2}')"
    " AND CAST(split_part(source_file, '_', 3) AS INT) BETWEEN 1 AND 31"
    " THEN make_date(2020, 10, CAST(split_part(source_file, '_', 3) AS INT)) END"
)
CLEANING_AUDIT_SQL = (
    "SELECT source_file, count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE"
    " coalesce(regexp_full_match(lang, '[a-z]{2}'), false) AND text IS NOT NULL AND place_name IS NOT NULL)::BIGINT"
    " AS rows_kept FROM posts GROUP BY source_file"
)
INGEST_QUALITY_REPORT_SQL = (
    "SELECT source_file, count(*)::BIGINT AS rows,"
    f" count(*) FILTER (WHERE NOT {_VALID_TIME_SQL})::BIGINT AS bad_time,"
    " count(*) FILTER (WHERE text IS NULL)::BIGINT AS no_text,"
    " count(*) FILTER (WHERE NOT coalesce(regexp_full_match(lang, '[a-z]{2}'), false))::BIGINT AS bad_lang,"
    " count(*) FILTER (WHERE place_name IS NULL)::BIGINT AS no_place,"
    " count(*) FILTER (WHERE retweet_count IS NULL)::BIGINT AS null_reposts,"
    " count(*) FILTER (WHERE favorite_count IS NULL)::BIGINT AS null_likes,"
    " count(*) FILTER (WHERE coalesce(contains(text, 'RT @'), false) AND NOT coalesce(retweeted, false))::BIGINT"
    " AS flag_fixed,"
    f" count(*) FILTER (WHERE {_VALID_TIME_SQL} AND TRY_CAST(substr(created_at, 1, 10) AS DATE) <> {_FILE_DAY_SQL})::BIGINT"
    " AS late FROM posts GROUP BY source_file"
)
DEDUP_POSTS_SQL = "SELECT DISTINCT * FROM posts"
DUPLICATE_POSTS_REPORT_SQL = (
    "SELECT tweet_id, count(*)::BIGINT AS copies, (SELECT count(*) FROM (SELECT DISTINCT * FROM posts q"
    " WHERE q.tweet_id = p.tweet_id))::BIGINT AS versions, count(DISTINCT source_file)::BIGINT AS files"
    " FROM posts p GROUP BY tweet_id HAVING count(*) >= 2"
)
