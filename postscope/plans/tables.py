"""The tables jobs start from: raw posts, the stored clean table and the word tables.

Cleaning is a narrow pass over the raw table. Jobs that start from clean posts share one stored
copy, written once per input under the session's shared folder and partitioned by day, so day
filters prune partitions and a lost executor recomputes from files, not from lineage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postscope.files import fingerprint, noted_facts, stored_folder
from postscope.functions.timestamps import is_valid_timestamp
from postscope.operators.cleaning import clean_posts, validate_source_files
from postscope.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, DEFAULT_MONTH
from postscope.sources.posts import load_posts_table, load_table
from postscope.workspace import job_dir

LOG = logging.getLogger("postscope.clean")

#: Tables with fewer rows are gathered by day before they are stored.
SMALL_TABLE = 2_000_000

STORED_CLEAN_SCHEMA = T.StructType(
    [f for f in CLEAN_SCHEMA.fields if f.name != "day"]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("time_repaired", T.BooleanType()),
        T.StructField("day", T.DateType()),
    ]
)


def posts_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/posts.parquet"


def raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_posts_table(spark, posts_path(tables_dir))


def word_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, tables_dir, name)


def rows_to_store(raw: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Clean rows as the clean table stores them: raw rows one by one, with no shuffle."""
    marked = raw.withColumn("time_repaired", ~is_valid_timestamp(F.col("created_at")))
    clean = clean_posts(marked, month=month, keep_source_file=True, extra_columns=("time_repaired",))
    return clean.select(*[f.name for f in STORED_CLEAN_SCHEMA.fields])


def write_clean_table(raw: DataFrame, target: str, month: str = DEFAULT_MONTH) -> dict:
    """Clean raw posts into target, partitioned by day; return rows read and rows kept.

    Nothing is written when a file's name lacks a day of the month. Rows are counted from the tables'
    own statistics, also where none is left. Each task writes the days it reads, so no post of a large
    table is shuffled. A small table is gathered by day first, or its days would lie in many tiny files.
    """
    validate_source_files(raw)
    rows_read, rows = raw.count(), rows_to_store(raw, month)
    if rows_read < SMALL_TABLE:
        rows = rows.hint("rebalance", "day")
    rows.write.option("maxRecordsPerFile", 5_000_000).partitionBy("day").parquet(target)
    return {"rows_read": rows_read, "rows_kept": read_clean_table(raw.sparkSession, target).count()}


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_CLEAN_SCHEMA).option("basePath", path).parquet(path)


def _clean_folder(spark: SparkSession, tables_dir: str, month: str) -> str:
    """The folder of the clean table of tables_dir, which is written first when there is none."""
    source, layout = posts_path(tables_dir), ",".join(STORED_CLEAN_SCHEMA.names)

    def write(folder: str) -> dict:
        audit = write_clean_table(load_posts_table(spark, source), folder, month)
        LOG.info(
            "cleaned %s: %d rows read, %d kept, %d removed",
            source, audit["rows_read"], audit["rows_kept"], audit["rows_read"] - audit["rows_kept"],
        )
        return audit

    return stored_folder(spark, job_dir(spark, "clean", fingerprint(spark, source, extra=month + layout)), write)


def stored_clean_posts(
    spark: SparkSession,
    tables_dir: str,
    month: str = DEFAULT_MONTH,
    with_source_file: bool = False,
    known_times: bool = False,
) -> DataFrame:
    """Clean posts of tables_dir, from the stored copy, writing it first when there is none.

    With known_times, created_at is null where cleaning had to invent the time of day.
    """
    df = read_clean_table(spark, _clean_folder(spark, tables_dir, month))
    if known_times:
        df = df.withColumn("created_at", F.when(~F.col("time_repaired"), F.col("created_at")))
    cols = CLEAN_COLUMNS + (["source_file"] if with_source_file else [])
    return df.select(*cols)


def clean_audit(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> dict:
    """Rows read and rows kept when the clean table of tables_dir was written."""
    return noted_facts(spark, _clean_folder(spark, tables_dir, month))
