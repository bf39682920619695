"""The stored artefacts of the topic study: corpus, sample, vocabulary and fitted model.

Each is written once per input (a fingerprint of the posts and stop words, plus the
parameters) and reused by every topic query, so fitting and counting see the same sample and
the same model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscope.files import fingerprint, stored_model, stored_table
from postscope.operators import topics as TP
from postscope.operators.search import posts_in_language
from postscope.plans.study import stored_scores
from postscope.plans.tables import posts_path, word_table
from postscope.workspace import job_dir

# Partitions of the stored sample: a fixed layout makes a seeded fit repeatable.
SAMPLE_PARTITIONS = 16


@dataclass
class TopicStudy:
    """A fitted study. vectorizer and model are None when no term is in enough posts."""

    spark: SparkSession
    tables_dir: str
    corpus: DataFrame
    sample: DataFrame
    sample_vocab: DataFrame
    vocabulary: list[str]
    vectorizer: CountVectorizerModel | None
    model: object | None
    k: int
    name: str

    def features(self, df: DataFrame) -> DataFrame:
        return self.vectorizer.transform(df)

    def infer(self, df: DataFrame) -> DataFrame:
        if self.model is None:
            return TP.prior_topics(df, self.k)
        return TP.infer_topics(self.features(df), self.model, self.k)

    def inferred_corpus(self) -> DataFrame:
        """Every corpus post with its sentiment, topic mixture and main topic, inferred once per model."""
        columns = ("tweet_id", "day", "sentiment", "topic_distribution", "main_topic")
        return stored_table(self.spark, f"{self.name}-inferred", lambda: self.infer(self.corpus).select(*columns))

    def inferred_sample(self) -> DataFrame:
        """Every sampled post with its topic mixture and main topic, inferred once per model."""
        return stored_table(self.spark, f"{self.name}-inferred-sample", lambda: self.infer(self.sample).drop("features"))

    def _topics_without(self, columns: dict[str, str]) -> DataFrame:
        """Every topic with empty arrays, where there are no terms."""
        empty = [F.array().cast(f"array<{kind}>").alias(name) for name, kind in columns.items()]
        return self.spark.range(self.k).select(F.col("id").cast("int").alias("topic"), *empty)

    def term_weights(self) -> DataFrame:
        if self.model is None:
            return self._topics_without({"term_weights": "double"})
        return TP.topic_term_weights(self.model, len(self.vocabulary))

    def described(self) -> DataFrame:
        if self.model is None:
            return self._topics_without({"terms": "string", "weights": "double"})
        return TP.describe_topics(self.term_weights(), self.sample_vocab)


def _study_base(spark: SparkSession, tables_dir: str) -> str:
    words = [f"{tables_dir.rstrip('/')}/{name}.parquet" for name in ("stopwords", "lexicon", "modifiers")]
    return job_dir(spark, "topic-study", fingerprint(spark, posts_path(tables_dir), *words))


def stored_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic corpus of tables_dir with each post's handle and sentiment, written once per input."""

    def build() -> DataFrame:
        scored = posts_in_language(stored_scores(spark, tables_dir), "en").select("tweet_id", "day", "text", "screen_name", "sentiment")
        return TP.corpus_from_prepared(scored, TP.stop_word_list(word_table(spark, tables_dir, "stopwords")))

    return stored_table(spark, f"{_study_base(spark, tables_dir)}/corpus", build)


def stored_sample(spark: SparkSession, tables_dir: str, n: int = TP.DEFAULT_SAMPLE, seed: int = TP.DEFAULT_SEED) -> DataFrame:
    """The random sample of the corpus that models are fitted on, written once per input."""

    def write_sample(df: DataFrame, path: str) -> None:
        (
            df.repartition(SAMPLE_PARTITIONS, "tweet_id")
            .sortWithinPartitions("tweet_id", "text")
            .write.parquet(path)
        )

    path = f"{_study_base(spark, tables_dir)}/sample-n{n}-s{seed}"
    return stored_table(spark, path, lambda: TP.sample_posts(stored_corpus(spark, tables_dir), n, seed), write_sample)


def topic_study(
    spark: SparkSession,
    tables_dir: str,
    n: int = TP.DEFAULT_SAMPLE,
    k: int = TP.DEFAULT_TOPICS,
    max_iter: int = TP.DEFAULT_ITERATIONS,
    seed: int = TP.DEFAULT_SEED,
    min_posts: int = TP.DEFAULT_MIN_POSTS,
    cap: int = TP.DEFAULT_VOCAB_CAP,
) -> TopicStudy:
    base = _study_base(spark, tables_dir)
    params = f"n{n}-s{seed}"
    corpus = stored_corpus(spark, tables_dir)

    sample = stored_sample(spark, tables_dir, n, seed)
    vocab = stored_table(
        spark, f"{base}/vocab-{params}-m{min_posts}-c{cap}",
        lambda: TP.vectorize_terms(sample, min_posts, cap),
    )
    vocabulary = TP.vocabulary_list(vocab, cap)
    name = f"{base}/model-{params}-m{min_posts}-c{cap}-k{k}-i{max_iter}"
    if not vocabulary:
        return TopicStudy(spark, tables_dir, corpus, sample, vocab, vocabulary, None, None, k, name)
    cv = TP.vectorizer(vocabulary)
    model = stored_model(
        spark,
        name,
        lambda: TP.fit_lda(cv.transform(sample), k, max_iter, seed),
        TP.load_model,
    )
    return TopicStudy(spark, tables_dir, corpus, sample, vocab, vocabulary, cv, model, k, name)


def choose_topic_count(spark: SparkSession, tables_dir: str, out: str, counts: tuple[int, ...] = (10, 25, 50)) -> DataFrame:
    """Fit a model of each size on nine tenths of the sample and compare them on the rest.

    One row per size; the one with the lowest log perplexity is chosen, the smaller of equals, and
    saved with its vocabulary as out/model and out/vocabulary. Without a vocabulary or a held-out
    post that uses it, measures are null and the smallest size is chosen.
    """
    sample = stored_sample(spark, tables_dir)
    fit_rows, held = sample.where(~TP.is_held_out()), sample.where(TP.is_held_out())
    TP.vectorize_terms(fit_rows).write.parquet(f"{out}/vocabulary")
    vocabulary = TP.vocabulary_list(spark.read.parquet(f"{out}/vocabulary"))
    models, rows = {}, []
    if vocabulary:
        cv = TP.vectorizer(vocabulary)
        fit_rows = cv.transform(fit_rows)
        known = StopWordsRemover(inputCol="filtered_tokens", outputCol="_unknown", stopWords=vocabulary, caseSensitive=True)
        held = cv.transform(known.transform(held).where(F.size("_unknown") < F.size("filtered_tokens")))
    for k in sorted(set(counts)):
        measures = (None, None)
        if vocabulary:
            models[k] = TP.fit_lda(fit_rows, k)
            measures = TP.held_out_quality(held, models[k], k)
        rows.append((k, *measures))
    chosen = min(rows, key=lambda r: (float("inf") if r[1] is None else r[1], r[0]))[0]
    if chosen in models:
        models[chosen].save(f"{out}/model")
    return spark.createDataFrame([(*r, r[0] == chosen) for r in rows], "k int, log_perplexity double, largest_share double, chosen boolean")
