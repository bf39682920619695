"""Quality rules for documents, and verdicts on whole hosts.

Each document's text is measured in its row. Rule failures are then counted by host, each host's
failure rate is shrunk towards the corpus's by a beta prior fitted to all hosts, and joined back to
its documents, where it decides together with their own failures. Only counts are shuffled, never text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postscope.workspace import fresh_dir

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: How tables are stored that whole texts come along in: in small row groups, as each task holds one, and well compressed.
WITH_TEXTS = {"parquet.block.size": 32 << 20, "compression": "zstd"}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeat_windows(text_words: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words that lie in a window of three words found twice or more.

    Windows are compared by 64-bit hash. Sorting them with their places brings equal ones
    together; texts whose windows all differ skip that.
    """
    at = F.col
    window = lambda word, i: F.xxhash64(word, F.get(at("words"), i + 1), F.get(at("words"), i + 2))
    hashed = text_words.withColumn("windows", F.slice(F.transform("words", window), F.lit(1), F.greatest(at("n_words") - 2, F.lit(0)).cast("int")))
    placed = hashed.withColumn(
        "placed",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")),
    )
    twice = lambda x, i: F.coalesce(x["h"] == F.get(at("placed"), i - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(at("placed"), i + 1)["h"], F.lit(False))
    found = placed.withColumn("found", F.sort_array(F.transform(F.filter("placed", twice), lambda x: x["i"])))
    # a window adds the words up to the next found window, three at most
    new_words = F.transform("found", lambda place, i: F.least(F.coalesce(F.get(at("found"), i + 1) - place, F.lit(3)), F.lit(3)))
    return found.withColumn("n_repeat_words", F.aggregate(new_words, F.lit(0).cast("long"), lambda total, n: total + n))


def measure_texts(docs: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, source and the measures of each whole text; words are runs of non-space characters.

    A null text has no words. Repeated rows are measured each. The columns in `also` come along.
    """
    base = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"), *also)
    spaced = F.translate("text", SPACE, " " * len(SPACE))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.length(_without(line, SPACE)) > 0)
    counted = base.select(
        "doc_id",
        "source",
        F.array_remove(F.split(spaced, " ", -1), "").alias("words"),
        F.length(_without(F.col("text"), SPACE)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        *also,
    )
    counted = counted.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
    return _repeat_windows(counted.withColumn("n_words", F.size("words").cast("long"))).select("doc_id", "source", *MEASURES, *also)


def base_failed() -> Column:
    """Fewer than 50 words, or over half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rule_failed() -> Column:
    """The base rules, or many symbols, many repeated lines, or words of unusual length."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.col("word_chars")
    return base_failed() | (F.col("n_symbols") > 0.1 * chars) | (F.col("n_dup_lines") > 0.1 * words) | ~(chars / words).between(2, 20)


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution of failure rates over hosts (columns n and failed), by moments.

    The spread between hosts is what exceeds the spread of chance. With one host, or hosts that
    differ no more than by chance, the prior weighs as much as 10,000 documents.
    """
    rate = F.col("failed") / F.col("n")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count("*").alias("hosts"), F.sum(F.col("n") * rate * rate).alias("squares")).first()
    if not total["n"]:
        return 1.0, 1.0
    mean = (total["failed"] + 0.5) / (total["n"] + 1)
    spread = total["squares"] / total["n"] - (total["failed"] / total["n"]) ** 2
    chance = mean * (1 - mean) * total["hosts"] / total["n"]
    weight = min(max(mean * (1 - mean) / max(spread - chance, 1e-9) - 1, 2.0), 10_000.0)
    return mean * weight, (1 - mean) * weight


def judge_documents(docs: DataFrame, most_failing: float = 0.5, trusted: float = 0.01, also: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, source, the measures, base_failed, host_rate and kept, one row per document.

    kept is false for a document that fails a base rule, and for every document of a host whose
    shrunk failure rate exceeds most_failing. A document that fails another rule is kept only if its
    host speaks for it: one whose shrunk rate is below trusted and below a tenth of the corpus's, so
    that neither a clean corpus nor one with a huge bad host makes all others trusted. Documents
    without a source belong to no host and are judged by their own failures alone. The measures are
    written once to the shared folder, with the columns in `also`.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "quality")
    measure_texts(docs, also).write.options(**WITH_TEXTS).parquet(path)
    measured = spark.read.parquet(path).withColumn("base_failed", base_failed())
    hosts = measured.where("source is not null").groupBy("source").agg(F.count("*").alias("n"), F.sum(rule_failed().cast("long")).alias("failed"))
    alpha, beta = beta_prior(hosts)
    rates = hosts.select("source", ((F.col("failed") + alpha) / (F.col("n") + alpha + beta)).alias("host_rate"))
    rates.write.parquet(f"{path}-hosts")  # so that Spark knows its size, and moves the documents only if it is large
    rates = spark.read.parquet(f"{path}-hosts")
    bad_host = F.coalesce(F.col("host_rate") > most_failing, F.lit(False))
    good_host = F.coalesce(F.col("host_rate") < min(trusted, 0.1 * alpha / (alpha + beta)), F.lit(False))
    return measured.join(rates, "source", "left").withColumn("kept", ~F.col("base_failed") & ~bad_host & (~rule_failed() | good_host))
