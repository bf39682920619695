"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, tables_dir) whose result is written and read again as the
next one's docs. All but the last return the columns of documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postscope.llm.language import UNKNOWN, fit_languages, label_languages
from postscope.llm.near_duplicates import find_classes
from postscope.llm.packing import pack_documents
from postscope.llm.pii import redact
from postscope.llm.quality import judge_documents
from postscope.workspace import fresh_dir

#: Below this score a text is too mixed or too unlike the known languages.
LEAST_LANGUAGE_SCORE = 0.3
#: Documents that a Python worker gets at once. Spark and the worker each hold several copies of a batch.
TEXTS_IN_BATCH = 1000


def _use_small_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in small batches from now on, as executors keep the memory of the largest."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXTS_IN_BATCH:  # 0 and less: no limit
        spark.conf.set(name, TEXTS_IN_BATCH)


def _row_key() -> Column:
    """A number for each row's id, text and source, as ids may be null or stand for several documents."""
    return F.xxhash64(*[part for name in ("doc_id", "text", "source") for part in (F.col(name).isNull(), F.col(name))])


def _keyed(docs: DataFrame) -> DataFrame:
    """docs with row keys for ids, so that what is found out about a row comes with its key."""
    return docs.withColumn("doc_id", _row_key())


def _stored_keys(keys: DataFrame, name: str) -> DataFrame:
    """The distinct row keys in doc_id, written first, so that a join with few of them needs no shuffle of texts."""
    path = fresh_dir(keys.sparkSession, name)
    keys.select(F.col("doc_id").alias("_row_key")).distinct().write.parquet(path)
    return keys.sparkSession.read.parquet(path)


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """docs without the rows whose keys are in the column doc_id of rejected."""
    return docs.withColumn("_row_key", _row_key()).join(_stored_keys(rejected, name), "_row_key", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters go."""
    _use_small_batches(spark)
    labelled = label_languages(_keyed(docs), fit_languages(docs))
    return _without(docs, labelled.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE)), "language-rejects")


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose host does."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", "text")
    return judge_documents(rows, also=("row",)).where("kept").select("row.*")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates, that with the smallest id, and one row of each repeated one."""
    _use_small_batches(spark)
    rows = docs.select(_row_key().alias("key"), F.col("doc_id").alias("id")).groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    classes = find_classes(_keyed(docs)).groupBy(F.col("doc_id").alias("key")).agg(F.min("class_id").alias("class_id"))
    first = rows.join(classes, "key").groupBy("class_id").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "key", "copies")).alias("first")).select("first.*")
    path = fresh_dir(spark, "first-of-class")
    first.select("key", "copies").write.parquet(path)
    first = spark.read.parquet(path)
    once = _without(docs, rows.join(first.where("copies = 1"), "key", "left_anti").select(F.col("key").alias("doc_id")), "duplicate-rejects")
    repeated = _stored_keys(first.where("copies > 1").select(F.col("key").alias("doc_id")), "repeated-rows")
    again = docs.withColumn("_row_key", _row_key()).join(repeated, "_row_key", "left_semi").dropDuplicates(["_row_key"])
    return once.union(again.select(*docs.columns))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of token ids with their places in sequences of 2048."""
    _use_small_batches(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), with_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("quality", keep_quality),
    ("near duplicates", keep_one_of_each_class),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table documents; each result is kept in the shared folder."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
