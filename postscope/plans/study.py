"""The whole study as one job: clean once, derive every result, write them through Spark sinks.

The clean table, the scored originals and the topic artefacts are each materialised once and
shared by all results, instead of rescanning the export files for every number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postscope.files import current_version, fingerprint, stored_table
from postscope.operators import metrics as M
from postscope.operators import rankings as R
from postscope.operators import sentiment as N
from postscope.operators import topics as TP
from postscope.operators.day_ranges import DailySummaries, summarise_days
from postscope.plans.tables import posts_path, stored_clean_posts, word_table
from postscope.sources.split_exports import read_split_posts
from postscope.sources.sinks import write_table_csv
from postscope.workspace import fresh_dir, job_dir

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("result", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)

# Names under which the study saves its rankings, and the query each comes from.
RANKING_RESULTS = {
    "top_languages": "total_tweets_per_language",
    "top_posters": "most_posters",
    "top_reposters": "most_retweeters",
    "top_active_users": "most_engagement_users",
    "top_users_by_likes": "top_users_by_likes",
    "top_users_by_reposts": "top_users_by_repost",
    "top_hashtags": "top_hashtags",
    "top_mentions": "top_mentioned_users",
}


def scores_folder(spark: SparkSession, tables_dir: str) -> str:
    """Where results are kept that depend on the posts, lexicon and modifiers of tables_dir."""
    d = tables_dir.rstrip("/")
    return job_dir(spark, "scored", fingerprint(spark, posts_path(d), f"{d}/lexicon.parquet", f"{d}/modifiers.parquet"))


def stored_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored originals of tables_dir, written once per input under the shared folder."""
    d = tables_dir.rstrip("/")

    def build() -> DataFrame:
        prepared = N.prepare_sentiment_text(stored_clean_posts(spark, d))
        return N.score_sentiment(prepared, word_table(spark, d, "lexicon"), word_table(spark, d, "modifiers"))

    return stored_table(spark, scores_folder(spark, d), build)


def daily_summaries(spark: SparkSession, tables_dir: str) -> DailySummaries:
    """The daily summaries of tables_dir, saved once per input; later ranges read them and no posts."""
    path = f"{scores_folder(spark, tables_dir)}-days"
    tables = summarise_days(stored_clean_posts(spark, tables_dir), stored_scores(spark, tables_dir))
    return DailySummaries(*[stored_table(spark, f"{path}/{name}", lambda df=df: df) for name, df in tables._asdict().items()])


def _csv(spark: SparkSession, df: DataFrame, path: str, name: str) -> tuple:
    path = write_table_csv(df, path)
    rows = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(path).count()
    return (name, "csv", path, rows)


def sentiment_results(spark: SparkSession, tables_dir: str, out: str) -> list[tuple]:
    scored = stored_scores(spark, tables_dir)
    return [
        _csv(spark, N.most_positive(scored), f"{out}/top_positive_comments", "top_positive_comments"),
        _csv(spark, N.most_negative(scored), f"{out}/top_negative_comments", "top_negative_comments"),
        _csv(spark, N.neutral_examples(scored), f"{out}/neutral_comments", "neutral_comments"),
    ]


def _metric_rows(spark: SparkSession, tables_dir: str, out: str, metrics: DataFrame) -> list[tuple]:
    from postscope.sources.sinks import write_metrics

    back = write_metrics(spark, metrics, f"{out}/metrics")
    names, folder = [r[0] for r in back.select("metric").collect()], current_version(spark, f"{out}/metrics")
    return [(m, "text", f"{folder}/metric={m}", 1) for m in sorted(names)]


def sentiment_metrics(scored: DataFrame) -> DataFrame:
    names = {"negative": "negative_comments_count", "neutral": "neutral_comments_count", "positive": "positive_comments_count"}
    dist = N.sentiment_distribution(scored)
    return dist.select(
        F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])[F.col("sentiment_class")].alias("metric"),
        F.col("posts").alias("value"),
    )


def topic_results(spark: SparkSession, tables_dir: str, out: str) -> list[tuple]:
    from postscope.plans.topic_study import topic_study

    study = topic_study(spark, tables_dir)
    inferred = study.inferred_sample()
    top = TP.top_topics(inferred, study.described())
    examples = TP.top_topic_examples(inferred)
    return [
        _csv(spark, top, f"{out}/top_10_topics", "top_10_topics"),
        _csv(spark, examples, f"{out}/top_topic_examples", "top_topic_examples"),
    ]


def _manifest(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def sentiment_report(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Normalise and score originals, save the three extracts and the class counts."""
    scored = stored_scores(spark, tables_dir)
    rows = sentiment_results(spark, tables_dir, out) + _metric_rows(spark, tables_dir, out, sentiment_metrics(scored))
    return _manifest(spark, rows)


def topic_report(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Corpus, sample, vocabulary and 25-topic fit; save the top topics and their examples."""
    return _manifest(spark, topic_results(spark, tables_dir, out))


def study_report(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Run the whole study into out and list its 24 saved results."""
    from postscope.plans.jobs import study_rankings
    from postscope.sources.sinks import write_rankings

    clean = stored_clean_posts(spark, tables_dir)
    scored = stored_scores(spark, tables_dir)
    rows = _metric_rows(spark, tables_dir, out, M.overview(clean).unionByName(sentiment_metrics(scored)))
    ranked = write_rankings(spark, study_rankings(spark, tables_dir), f"{out}/rankings")
    counts = {r[0]: r[1] for r in ranked.groupBy("ranking").count().collect()}
    folder = current_version(spark, f"{out}/rankings")
    rows += [(RANKING_RESULTS[k], "json", f"{folder}/ranking={k}", counts.get(k, 0)) for k in RANKING_RESULTS]
    rows.append(_csv(spark, M.daily_counts(clean), f"{out}/daily_tweets", "daily_tweets"))
    rows.append(_csv(spark, R.top_posts_by_likes(clean).drop("rank"), f"{out}/top_tweet_likes", "top_tweet_likes"))
    rows.append(_csv(spark, R.top_posts_by_reposts(clean).drop("rank"), f"{out}/top_tweet_retweet", "top_tweet_retweet"))
    rows.append(
        _csv(spark, R.top_posts_by_engagement(clean).drop("rank"), f"{out}/top_tweet_engagement", "top_tweet_engagement")
    )
    rows += sentiment_results(spark, tables_dir, out)
    rows += topic_results(spark, tables_dir, out)
    return _manifest(spark, rows)


def load_exports(spark: SparkSession, exports: str, words_dir: str) -> str:
    """Read a folder of CSV exports once into a new tables folder, beside the word tables of words_dir."""
    tables_dir = fresh_dir(spark, "exports")
    read_split_posts(spark, exports).write.parquet(posts_path(tables_dir))
    for name in ("lexicon", "modifiers", "stopwords"):
        word_table(spark, words_dir, name).write.parquet(f"{tables_dir}/{name}.parquet")
    return tables_dir


def study_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the 24 results as (result, rank, name, value)."""
    from postscope.plans import jobs

    def lines(df: DataFrame, result: str, name: str, value: str, order: str | None = None) -> DataFrame:
        rank = F.expr(f"row_number() over (order by {order})") if order else F.col("rank")  # ten rows, or one a day
        return df.select(F.lit(result).alias("result"), rank.cast("int").alias("rank"), F.expr(name).cast("string").alias("name"), F.expr(value).cast("double").alias("value"))

    topics = jobs.top_topic_examples(spark, tables_dir)
    parts = [
        jobs.headline_metrics(spark, tables_dir).select(F.col("metric").alias("result"), F.lit(1).alias("rank"), F.lit(None).cast("string").alias("name"), F.col("value").cast("double")),
        jobs.study_rankings(spark, tables_dir).select(F.col("ranking").alias("result"), "rank", "name", F.col("value").cast("double")),
        lines(jobs.daily_counts(spark, tables_dir), "daily_counts", "date", "total_tweets", "date"),
        lines(jobs.top_posts_by_likes(spark, tables_dir), "top_posts_by_likes", "tweet_id", "favorite_count"),
        lines(jobs.top_posts_by_reposts(spark, tables_dir), "top_posts_by_reposts", "tweet_id", "retweet_count"),
        lines(jobs.top_posts_by_engagement(spark, tables_dir), "top_posts_by_engagement", "tweet_id", "bigint(favorite_count) + retweet_count"),
        lines(jobs.most_positive(spark, tables_dir), "most_positive", "tweet_id", "sentiment"),
        lines(jobs.most_negative(spark, tables_dir), "most_negative", "tweet_id", "sentiment"),
        lines(jobs.neutral_examples(spark, tables_dir), "neutral_examples", "tweet_id", "sentiment", "tweet_id"),
        lines(jobs.top_topics(spark, tables_dir), "top_topics", "topic", "occurrences", "occurrences desc, topic"),
        lines(topics, "top_topic_examples", "tweet_id", "main_topic", "topic_distribution[main_topic] desc, tweet_id"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def study_from_exports(spark: SparkSession, exports: str, words_dir: str, out: str) -> DataFrame:
    """Run the whole study over a folder of daily CSV exports: save its 24 results in out, return their lines.

    Every *.csv file directly in the folder is read, and nothing else. words_dir holds the word tables.
    """
    tables_dir = load_exports(spark, exports, words_dir)
    study_report(spark, tables_dir, out)
    return study_lines(spark, tables_dir)
