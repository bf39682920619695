"""Cleaning raw posts into the 13-column table every analysis starts from.

The steps are narrow projections and filters: one stage, no shuffle and no action. The order
matters only where a later step reads a repaired value: the repost flag is repaired from the
text, counts are filled and the day is derived from the repaired time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postscope.functions.timestamps import day_of, has_file_day, repaired_created_at
from postscope.schema import CLEAN_COLUMNS, DEFAULT_MONTH, GEO_COLUMNS


def valid_language(lang: Column) -> Column:
    """True for exactly two lower-case ASCII letters; false for null."""
    return F.coalesce(lang.rlike(r"^[a-z]{2}\z"), F.lit(False))


def keep_condition(df: DataFrame) -> Column:
    """The row filter of cleaning: a valid language, a text and a place ('NA' counts as a place)."""
    return valid_language(F.col("lang")) & F.col("text").isNotNull() & F.col("place_name").isNotNull()


def repair_timestamps(df: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Replace a null or invalid created_at with the file's day and one time of day per file."""
    return df.withColumn(
        "created_at", repaired_created_at(F.col("created_at"), F.col("source_file"), month)
    )


def drop_geo_columns(df: DataFrame) -> DataFrame:
    return df.drop(*GEO_COLUMNS)


def keep_valid_language(df: DataFrame) -> DataFrame:
    return df.filter(valid_language(F.col("lang")))


def require_text(df: DataFrame) -> DataFrame:
    return df.filter(F.col("text").isNotNull())


def require_place(df: DataFrame) -> DataFrame:
    """Drop rows with a null place; the text 'NA' stays."""
    return df.filter(F.col("place_name").isNotNull())


def repair_repost_flag(df: DataFrame) -> DataFrame:
    """A text containing 'RT @' marks a repost; otherwise the flag stays, null included."""
    return df.withColumn(
        "retweeted", F.when(F.col("text").contains("RT @"), F.lit(True)).otherwise(F.col("retweeted"))
    )


def fill_counts(df: DataFrame) -> DataFrame:
    """Null repost and like counts become 0."""
    return df.withColumn("retweet_count", F.coalesce(F.col("retweet_count"), F.lit(0))).withColumn(
        "favorite_count", F.coalesce(F.col("favorite_count"), F.lit(0))
    )


def add_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", day_of(F.col("created_at")))


def invalid_source_files(raw: DataFrame, limit: int = 20) -> list[str]:
    """Names of files whose third '_' part is no day of the month (at most `limit` of them).

    Reads only the source_file column, which a columnar scan prunes to a small fraction.
    """
    bad = (
        raw.select("source_file")
        .filter(~has_file_day(F.col("source_file")) | F.col("source_file").isNull())
        .distinct()
        .limit(limit)
        .collect()
    )
    return [r[0] for r in bad]


def validate_source_files(raw: DataFrame) -> None:
    """Reject the input when any file name lacks a day of the month."""
    bad = invalid_source_files(raw)
    if bad:
        raise ValueError(f"source files without a day of the month: {sorted(map(str, bad))}")


def clean_posts(
    raw: DataFrame,
    month: str = DEFAULT_MONTH,
    keep_source_file: bool = False,
    validate_files: bool = False,
    extra_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Clean raw posts: repair times, flags and counts, drop unusable rows, derive the day.

    raw holds the 16 declared fields and source_file. Repeated rows and ids are kept. With
    validate_files=True the file names are checked first, which runs one small job.
    extra_columns of raw pass through unchanged.
    """
    if validate_files:
        validate_source_files(raw)
    df = (
        raw.transform(drop_geo_columns)
        .transform(keep_valid_language)
        .transform(require_text)
        .transform(require_place)
        .transform(lambda d: repair_timestamps(d, month))
        .transform(repair_repost_flag)
        .transform(fill_counts)
        .transform(add_day)
    )
    cols = CLEAN_COLUMNS + (["source_file"] if keep_source_file else []) + list(extra_columns)
    return df.select(*cols)


# Reference SQL of cleaning for DuckDB over a `posts` view: the same rules, stated as one query.
# Repaired rows get the seconds of day given by the first 8 hex digits of md5(source_file).
CLEAN_WITH_FILE_SQL = """
SELECT tweet_id, created_at, user_id_str, text, hashtags, retweet_count, favorite_count,
       in_reply_to_screen_name, source, retweeted, lang, place_name, screen_name,
       CAST(substr(created_at, 1, 10) AS DATE) AS day, source_file
FROM (
  SELECT tweet_id,
    CASE WHEN coalesce(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), false)
              AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
         THEN created_at
         ELSE '2020-10-' || lpad(split_part(source_file, '_', 3), 2, '0') || ' '
              || lpad(CAST((('0x' || substr(md5(source_file), 1, 8))::BIGINT % 86400) // 3600 AS VARCHAR), 2, '0') || ':'
              || lpad(CAST(((('0x' || substr(md5(source_file), 1, 8))::BIGINT % 86400) % 3600) // 60 AS VARCHAR), 2, '0') || ':'
              || lpad(CAST((('0x' || substr(md5(source_file), 1, 8))::BIGINT % 86400) % 60 AS VARCHAR), 2, '0')
    END AS created_at,
    user_id_str, text, hashtags,
    coalesce(retweet_count, 0) AS retweet_count,
    coalesce(favorite_count, 0) AS favorite_count,
    in_reply_to_screen_name, source,
    CASE WHEN contains(text, 'RT @') THEN true ELSE retweeted END AS retweeted,
    lang, place_name, screen_name, source_file
  FROM posts
  WHERE coalesce(regexp_full_match(lang, '[a-z]{2}'), false) AND text IS NOT NULL AND place_name IS NOT NULL
)
"""

CLEAN_POSTS_SQL = (
    "SELECT tweet_id, created_at, user_id_str, text, hashtags, retweet_count, favorite_count,"
    " in_reply_to_screen_name, source, retweeted, lang, place_name, screen_name, day FROM ("
    + CLEAN_WITH_FILE_SQL
    + ")"
)

# A WITH clause naming the clean posts `clean`, for reference queries that start from them.
CLEAN_CTE = "WITH clean AS (" + CLEAN_POSTS_SQL + ")\n"

# The same with a null created_at where the time was repaired.
KNOWN_TIMES_CTE = (
    "WITH clean AS (SELECT * REPLACE (CASE WHEN created_at IN (SELECT created_at FROM posts WHERE created_at IS NOT NULL"
    " AND posts.tweet_id = c.tweet_id AND posts.source_file = c.source_file) THEN created_at END AS created_at)"
    " FROM (" + CLEAN_WITH_FILE_SQL + ") c)\n"
)
