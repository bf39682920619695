"""Incremental loading of delivered export files into the clean table.

Deliveries are taken from a landing log in arrival order (landed_at, then landing_id) in
batches. Each batch is handled in three steps:

1. its deliveries are judged: a loadable file name ends in '.csv' and its third '_' part is a
   day number 1 to 31; anything else is rejected with a reason and loads nothing;
2. the clean rows of each loadable file, from its latest delivery in the batch, are written to
   data/batch=ID, partitioned by day;
3. the judged deliveries are written to deliveries/batch=ID, which commits the batch.

A restart skips every delivery already in a committed batch. The deliveries of a batch that died
before its commit are loaded again under another id, and only committed batches are read, so no
row is lost or doubled. Readers see, for each file, only the rows of its latest committed delivery, so a
re-delivered file replaces its earlier rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postscope.files import finished_folders
from postscope.functions.timestamps import has_file_day
from postscope.operators.cleaning import CLEAN_WITH_FILE_SQL, clean_posts
from postscope.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, DEFAULT_MONTH

LOADED = "loaded"
REJECTED = "rejected"
DELIVERY_COLUMNS = ["landing_id", "file_name", "landed_at", "status", "reason"]
# Largest file list of one batch that is broadcast to pick the batch's rows.
BROADCAST_FILES = 100_000
# A batch has at least LEAST_DELIVERIES; a longer log has larger batches, not more than MOST_BATCHES.
LEAST_DELIVERIES = 100
MOST_BATCHES = 10


def judge_deliveries(landings: DataFrame) -> DataFrame:
    """Each delivery with its status and, when rejected, the reason."""
    name = F.col("file_name")
    reason = (
        F.when(~F.coalesce(name.endswith(".csv"), F.lit(False)), F.lit("not a .csv file"))
        .when(~has_file_day(name), F.lit("no day of the month in the third '_' part"))
    )
    return landings.select(
        F.col("landing_id").cast("long").alias("landing_id"),
        "file_name",
        "landed_at",
        F.when(reason.isNull(), F.lit(LOADED)).otherwise(F.lit(REJECTED)).alias("status"),
        reason.alias("reason"),
    )


def committed_deliveries(spark: SparkSession, target: str) -> DataFrame | None:
    """The log of completely loaded batches; a batch stopped half-way is not among them."""
    batches = finished_folders(spark, f"{target}/deliveries/batch=*")
    if not batches:
        return None
    return spark.read.option("basePath", f"{target}/deliveries").parquet(*batches)


def _latest_per_file(deliveries: DataFrame) -> DataFrame:
    loaded = deliveries.filter(F.col("status") == LOADED)
    return loaded.groupBy(F.col("file_name").alias("source_file")).agg(
        F.max_by("landing_id", F.struct("landed_at", "landing_id")).alias("landing_id")
    )


def _arrival_order() -> list[Column]:
    return [F.col("landed_at").asc(), F.col("landing_id").asc()]


def landed_file_reader(spark: SparkSession, folder: str) -> Callable[[list[str]], DataFrame]:
    """Rows of named export files in a landing folder, read by path with the export reader."""
    from postscope.sources.posts import read_post_files

    base = folder.rstrip("/")
    return lambda names: read_post_files(spark, [f"{base}/{n}" for n in names])


def by_file(raw: DataFrame, folder: str) -> DataFrame:
    """Raw rows stored in order of source_file; a filter on a range of files skips most others.

    The number of stored files depends on the size of the rows, not on how many files they came from.
    """
    raw.repartitionByRange("source_file", "tweet_id").sortWithinPartitions("source_file").write.parquet(folder)
    return raw.sparkSession.read.schema(raw.schema).parquet(folder)


def deliveries_per_batch(landings: DataFrame) -> int:
    """A batch size that loads a log of any length in few batches, as each has a fixed cost."""
    return max(LEAST_DELIVERIES, -(-landings.count() // MOST_BATCHES))


def ingest_landings(
    spark: SparkSession,
    landings: DataFrame,
    raw: DataFrame | Callable[[list[str]], DataFrame],
    target: str,
    max_deliveries_per_batch: int | None = None,
    max_batches: int | None = None,
    month: str = DEFAULT_MONTH,
) -> int:
    """Load pending deliveries into target; return the number of batches committed by this call.

    raw is either a table of raw rows carrying source_file, filtered to the range of each batch's file
    names before its files are picked (see by_file for many batches), or a function reading the rows of named files
    (such as landed_file_reader), so a batch reads only its own files. max_batches stops early, as a
    stopped job would; a later call resumes after the last committed batch.
    """
    if callable(raw) and (max_deliveries_per_batch is None or max_deliveries_per_batch > BROADCAST_FILES):
        raise ValueError(f"reading files by name needs max_deliveries_per_batch of at most {BROADCAST_FILES}")
    done = 0
    while max_batches is None or done < max_batches:
        committed = committed_deliveries(spark, target)
        pending = landings
        if committed is not None:
            pending = landings.join(committed.select("landing_id"), "landing_id", "left_anti")
        ordered = pending.orderBy(*_arrival_order())
        if max_deliveries_per_batch is not None:
            ordered = ordered.limit(max_deliveries_per_batch)
        name = f"batch={uuid.uuid4().hex}"
        staged = f"{target}/pending/{name}"
        judge_deliveries(ordered).write.parquet(staged)
        batch = spark.read.parquet(staged)
        if batch.limit(1).count() == 0:
            break
        latest = _latest_per_file(batch)
        if max_deliveries_per_batch is not None and max_deliveries_per_batch <= BROADCAST_FILES:
            # At most max_deliveries_per_batch files: the list is small to read and to broadcast.
            if callable(raw):
                source = raw([r[0] for r in latest.select("source_file").collect()])
            else:
                source = raw.filter(F.col("source_file").between(*latest.agg(F.min("source_file"), F.max("source_file")).first()))
            picked = source.join(F.broadcast(latest), "source_file")
        else:
            picked = raw.join(latest, "source_file")
        rows = clean_posts(picked, month=month, extra_columns=("source_file", "landing_id"))
        rows.write.partitionBy("day").parquet(f"{target}/data/{name}")
        batch.write.parquet(f"{target}/deliveries/{name}")
        done += 1
    return done


def rejected_deliveries(spark: SparkSession, target: str) -> DataFrame:
    committed = committed_deliveries(spark, target)
    if committed is None:
        raise ValueError(f"nothing has been loaded into {target}")
    return committed.filter(F.col("status") == REJECTED).select(*DELIVERY_COLUMNS)


def current_clean_table(spark: SparkSession, target: str) -> DataFrame:
    """The clean rows of every loaded file's latest delivery, with source_file and landing_id."""
    committed = committed_deliveries(spark, target)
    if committed is None:
        raise ValueError(f"nothing has been loaded into {target}")
    batches = [f"{target}/data/{folder.rpartition('/')[2]}" for folder in finished_folders(spark, f"{target}/deliveries/batch=*")]
    columns = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("source_file", T.StringType()), T.StructField("landing_id", T.LongType())])
    data = spark.read.schema(columns).option("basePath", f"{target}/data").parquet(*batches)
    latest = _latest_per_file(committed)
    current = data.join(latest, ["source_file", "landing_id"], "left_semi")
    return current.select(*CLEAN_COLUMNS, "source_file", "landing_id")


# Reference SQL for DuckDB (views posts, landings): clean rows of every loadable file with the
# landing id of its latest delivery.

INCREMENTAL_INGEST_SQL = (
    "WITH latest AS (SELECT file_name, arg_max(landing_id, (landed_at, landing_id)) AS landing_id FROM landings"
    " WHERE ends_with(file_name, '.csv') AND regexp_full_match(split_part(file_name, '_', 3), '[0-9]{1,2}')"
    " AND CAST(split_part(file_name, '_', 3) AS INT) BETWEEN 1 AND 31 GROUP BY file_name)"
    " SELECT c.*, latest.landing_id FROM (" + CLEAN_WITH_FILE_SQL + ") c JOIN latest ON c.source_file = latest.file_name"
)
