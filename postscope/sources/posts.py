"""Readers of raw posts and of the word tables sentiment and topic work use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscope.schema import RAW_COLUMNS, RAW_FIELDS, RAW_SCHEMA

# Marker the CSV parser gives an unquoted empty field. No export value equals it, so such a
# field reads as null while a quoted empty field ("") reads as the empty string.
NULL_MARKER = "\u0000"

# CSV options of a daily export: a header line, '"' as quote and escape, fields spanning lines.
# White space is never trimmed, 'NA' is never read as null, and "" stays an empty string.
EXPORT_CSV_OPTIONS = {
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_posts(spark: SparkSession, folder: str, glob: str = "*.csv", largest: int | None = None) -> DataFrame:
    """Read every export file matching glob directly in folder by the declared 16-field schema.

    Files of more than `largest` bytes are left out, if that is given.

    Unparsable numbers or flags become null and the row is kept. source_file is the name of
    each row's file. A multi-line CSV file cannot be split, so a file is read by one task.
    """
    df = (
        spark.read.schema(RAW_SCHEMA)
        .options(**EXPORT_CSV_OPTIONS)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "false")
        .csv(folder)
    )
    if largest is not None:
        df = df.where(F.col("_metadata.file_size") <= largest)
    return df.select(*RAW_FIELDS, F.col("_metadata.file_name").alias("source_file"))


def read_post_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the named export files by the declared schema, with each row's file name."""
    df = spark.read.schema(RAW_SCHEMA).options(**EXPORT_CSV_OPTIONS).csv(paths)
    return df.select(*RAW_FIELDS, F.col("_metadata.file_name").alias("source_file"))


def union_posts(*frames: DataFrame) -> DataFrame:
    """Union of raw post frames by column name, duplicates kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_posts_table(spark: SparkSession, path: str) -> DataFrame:
    """Raw posts stored as a table: the 16 fields plus source_file."""
    return spark.read.parquet(path).select(*RAW_COLUMNS)


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
