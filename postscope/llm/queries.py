"""Queries over folders of Parquet tables: one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscope.llm.alignment import align_tokenizers
from postscope.llm.fingerprints import compare_with_edits
from postscope.llm.hard_negatives import mine_hard_negatives
from postscope.llm.language import fit_languages, label_languages
from postscope.llm.near_duplicates import find_classes
from postscope.llm.packing import pack_documents
from postscope.llm.pieces import encode_and_decode
from postscope.llm.pii import KINDS, personal_spans, spans_text
from postscope.llm.quality import MEASURES, judge_documents
from postscope.llm.sharding import row_size, write_shards
from postscope.llm.simhash import find_components
from postscope.llm.urls import judge_urls, url_list
from postscope.llm.warc import archive_pages

#: Which parts of the web may be crawled: the longest rule that fits a URL decides.
CRAWL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
#: Listed sites of adult content, gambling, spam and trackers.
BLOCKED_SITES = tuple(
    ("block", f"{name}.example.{end}/") for name in ("adult-x", "ads-track", "casino-win", "cheap-pills", "free-bets", "spam-farm") for end in ("com", "net", "org")
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled, by rules and a list of blocked sites."""
    listed = url_list(spark, CRAWL_RULES, True).union(url_list(spark, BLOCKED_SITES, False))
    return judge_urls(_table(spark, tables_dir, "pages"), listed)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality measures, its host's failure rate, and whether it is kept."""
    judged = judge_documents(_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept", "host_rate")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data: counts and places by kind."""
    found = personal_spans(_table(spark, tables_dir, "documents"))
    kinds = F.transform("sure", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    order = {kind: place for place, kind in enumerate((*KINDS, "like_email", "like_ip", "like_card", "like_phone", "secret"))}
    ranks = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    every = F.transform(
        F.array_sort(F.transform(F.concat("sure", "added"), lambda s: F.struct(ranks[s["kind"]].alias("rank"), s["start"].alias("start"), s.alias("span")))), lambda x: x["span"]
    )
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("sure")), 256).alias("base_sha256"), spans_text(every).alias("spans"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint, and how like it is to those of an edited text and the next document."""
    return compare_with_edits(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, by a model of two thirds of the labelled ones; held_out tells the others."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    return label_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of token ids with their places in sequences of 2048."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(_table(spark, tables_dir, "documents"), path)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_and_decode(_table(spark, tables_dir, "documents"), path)


def shuffled_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Where each document lies in the shuffled shards, read back from their files."""
    written = spark.read.parquet(write_shards(_table(spark, tables_dir, "documents"), shards))
    return written.select(
        "doc_id", row_size().alias("size"), F.crc32("text").alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near duplicates and number of links, by sets of five-word runs."""
    return find_classes(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The WARC records of all pages, read back from the archives written for them."""
    return archive_pages(_table(spark, tables_dir, "pages"))


def fingerprint_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the component of documents within two bits of each other."""
    return find_components(_table(spark, tables_dir, "documents"))


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of other labels that score nearly as high as the positives of every hundredth vector.

    A seventh of the labels are moved on by one first, as wrongly labelled copies make the hardest negatives.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(_table(spark, tables_dir, "embeddings").withColumn("label", moved), F.col("vec_id") % 100 == 0)


def aligned_tokenizers(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-pair vocabulary and a SentencePiece model meet in each document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
