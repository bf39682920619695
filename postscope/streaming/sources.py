"""Streaming sources of raw posts: export files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscope.schema import RAW_COLUMNS, RAW_FIELDS, RAW_SCHEMA
from postscope.sources.posts import EXPORT_CSV_OPTIONS


def post_file_stream(
    spark: SparkSession,
    folder: str,
    fmt: str = "csv",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw posts from files arriving in folder, each file read once.

    fmt='csv' reads export files by the declared schema and names each row's file;
    fmt='parquet' reads tables that already carry source_file.
    """
    reader = spark.readStream
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.schema(RAW_SCHEMA).options(**EXPORT_CSV_OPTIONS).option("pathGlobFilter", glob or "*.csv")
        df = reader.csv(folder)
        return df.select(*RAW_FIELDS, F.col("_metadata.file_name").alias("source_file"))
    if fmt == "parquet":
        from postscope.schema import RAW_SCHEMA as S
        from pyspark.sql import types as T

        schema = T.StructType(S.fields + [T.StructField("source_file", T.StringType())])
        reader = reader.schema(schema)
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        return reader.parquet(folder).select(*RAW_COLUMNS)
    raise ValueError(f"unsupported stream format {fmt!r}")
