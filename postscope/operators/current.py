"""A current-posts table: one row per post id, the most recently captured version.

A merge rewrites only the days it touches: the days of the new rows, plus the days that already
hold one of their ids, found from the id and day columns alone. Their rows go to a new folder, and
then a small list of every day's folder is written, which is the table's new version. Readers use
the latest complete list, so they see all of a merge or nothing of it, and earlier versions stay
readable. The row of each id is chosen by latest capture day, then most likes, then most reposts,
with a max_by aggregate combined map-side, so an id with many captures costs one row per partition
before the shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscope.files import finished_folders
from postscope.functions.timestamps import file_date
from postscope.schema import CLEAN_COLUMNS, DEFAULT_MONTH

CURRENT_COLUMNS = CLEAN_COLUMNS + ["captured_day"]


def with_capture_day(clean_with_file: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Clean rows carrying source_file, as current-table rows with their capture day."""
    return clean_with_file.withColumn("captured_day", file_date(F.col("source_file"), month)).select(
        *CURRENT_COLUMNS
    )


def latest_versions(rows: DataFrame) -> DataFrame:
    """Per tweet_id, the row with the latest captured_day, then most likes, then most reposts."""
    order = F.struct("captured_day", "favorite_count", "retweet_count")
    picked = rows.groupBy("tweet_id").agg(F.max_by(F.struct(*CURRENT_COLUMNS), order).alias("r"))
    return picked.select("r.*")


def _versions(spark: SparkSession, table_dir: str) -> list[str]:
    return sorted(finished_folders(spark, f"{table_dir}/versions/v=*"))


def day_folders(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """The folder that holds each day's rows in the latest version: {'2020-10-01': 'merge-0-...', ...}."""
    versions = _versions(spark, table_dir)
    return {r["day"]: r["folder"] for r in spark.read.parquet(versions[-1]).collect()} if versions else {}  # one row for each day


def _read_days(spark: SparkSession, table_dir: str, folders: dict[str, str]) -> DataFrame | None:
    paths = [f"{table_dir}/{folder}/_day={day}" for day, folder in sorted(folders.items())]
    return spark.read.parquet(*paths).select(*CURRENT_COLUMNS) if paths else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest version of the table; None before the first merge."""
    return _read_days(spark, table_dir, day_folders(spark, table_dir))


def merge_current_posts(spark: SparkSession, table_dir: str, updates: DataFrame) -> DataFrame:
    """Merge update rows (current-table columns) into the table; return the current table.

    A newer capture replaces the stored row and an older one is ignored, so merging the same
    rows again changes nothing. One merge runs at a time. Merging no rows into no table gives no rows.
    """
    updates = updates.select(*CURRENT_COLUMNS)
    number, folders = len(_versions(spark, table_dir)), day_folders(spark, table_dir)
    current = _read_days(spark, table_dir, folders)
    touched = updates.select("day")
    if current is not None:
        holding = current.select("tweet_id", "day").join(updates.select("tweet_id").distinct(), "tweet_id", "left_semi")
        touched = touched.unionByName(holding.select("day"))
    days = {str(r[0]) for r in touched.distinct().collect()}  # one entry for each calendar day
    if not days:
        return updates if current is None else current
    old = _read_days(spark, table_dir, {day: folder for day, folder in folders.items() if day in days})
    merged = latest_versions(updates if old is None else old.unionByName(updates))
    folder = f"merge-{number}-{uuid.uuid4().hex[:12]}"
    merged.withColumn("_day", F.col("day")).hint("rebalance", "_day").write.partitionBy("_day").parquet(f"{table_dir}/{folder}")
    kept = {str(r[0]) for r in spark.read.parquet(f"{table_dir}/{folder}").select("day").distinct().collect()}
    version = {day: where for day, where in folders.items() if day not in days} | dict.fromkeys(kept, folder)
    listed = spark.createDataFrame(sorted(version.items()), "day string, folder string").coalesce(1)
    listed.write.parquet(f"{table_dir}/versions/v={number:08d}-{uuid.uuid4().hex[:12]}")
    return _read_days(spark, table_dir, version)
