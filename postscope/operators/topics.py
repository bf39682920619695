"""Topic modelling of English originals with MLlib's latent Dirichlet allocation.

The corpus is a row-local rewrite of the text. The sample is exact and uniform: every row gets
an independent uniform key and the n smallest keys win; only the keys near the cut reach one
task. The vocabulary comes from grouped term and document counts, ordered by us so it does not
depend on partitioning, and feeds CountVectorizerModel.from_vocabulary. Topic rollups are
grouped counts and a broadcast of the single winning topic.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import LDA, LDAModel, LocalLDAModel
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postscope.functions.text import strip_mentions_and_links, whitespace_tokens
from postscope.operators.cleaning import CLEAN_CTE as _CLEAN_CTE
from postscope.operators.ranking import per_group_top_k, top_k
from postscope.operators.search import originals, posts_in_language

CORPUS_COLUMNS = ["tweet_id", "day", "text", "tokens", "filtered_tokens"]
MIN_TOKENS = 5
MAX_STOP_WORDS = 100_000
DEFAULT_SAMPLE = 500_000
DEFAULT_MIN_POSTS = 10
DEFAULT_VOCAB_CAP = 134_892
DEFAULT_TOPICS = 25
DEFAULT_ITERATIONS = 10
DEFAULT_SEED = 1234


def stop_word_list(stopwords: DataFrame) -> list[str]:
    """The stop words of a one-column table, for StopWordsRemover; refuses an unbounded table."""
    words = stopwords.select("word").limit(MAX_STOP_WORDS + 1).collect()
    if len(words) > MAX_STOP_WORDS:
        raise ValueError(f"stop-word table exceeds {MAX_STOP_WORDS} rows")
    return sorted({w[0] for w in words if w[0] is not None})


def remove_stop_words(df: DataFrame, stop_words: list[str]) -> DataFrame:
    """filtered_tokens: tokens not equal to any stop word, order and repeats kept."""
    remover = StopWordsRemover(
        inputCol="tokens", outputCol="filtered_tokens", stopWords=stop_words, caseSensitive=True
    )
    return remover.transform(df)


def corpus_from_prepared(prepared: DataFrame, stop_words: list[str], min_tokens: int = MIN_TOKENS) -> DataFrame:
    """Topic columns from sentiment-normalised text: letters only, tokens, stop words out, short posts out.

    Every other column of prepared passes through; text becomes the topic text.
    """
    df = prepared.withColumn(
        "text", F.regexp_replace(F.col("text"), r"[^A-Za-z_ \t\n\x0B\f\r]+", "")
    ).withColumn("tokens", whitespace_tokens(F.col("text")))
    found = remove_stop_words(df, stop_words)
    # A plain filter would work out the tokens of every post twice: to test their number and to return them.
    long_enough = F.filter(F.array("filtered_tokens"), lambda tokens: F.size(tokens) >= min_tokens)
    return found.select(*df.columns, F.explode(long_enough).alias("filtered_tokens"))


def topic_corpus(
    clean: DataFrame, stop_words: list[str], min_tokens: int = MIN_TOKENS, also: tuple[str, ...] = ()
) -> DataFrame:
    """English originals prepared for topic modelling; the columns in `also` come along."""
    base = posts_in_language(originals(clean), "en").select("tweet_id", "day", "text", *also)
    prepared = base.withColumn("text", strip_mentions_and_links(F.col("text")))
    return corpus_from_prepared(prepared, stop_words, min_tokens).select(*CORPUS_COLUMNS, *also)


def sample_keys(corpus: DataFrame, seed: int) -> DataFrame:
    """The corpus with a unique uniform key per row occurrence: (_u, _id).

    Deterministic when corpus has a fixed layout, as a stored or checkpointed table has.
    """
    return corpus.withColumn("_u", F.rand(seed)).withColumn("_id", F.monotonically_increasing_id())


def sample_posts(corpus: DataFrame, n: int = DEFAULT_SAMPLE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, rows) rows, uniformly without replacement; returns a lazy frame.

    corpus must have a fixed layout (stored or checkpointed). A few small jobs find the key of
    the n-th row; the rows themselves never leave their partitions. The caller materialises
    the result once.
    """
    keyed = sample_keys(corpus, seed)
    total = keyed.count()
    if total <= n:
        return keyed.drop("_u", "_id")
    q = min(1.0, (n + 8 * math.sqrt(n) + 64) / total)
    while True:
        cand = keyed.filter(F.col("_u") < q)
        got = cand.count()
        if got >= n or q >= 1.0:
            break
        q = min(1.0, q * 2)
    cut = cand.select("_u", "_id").orderBy("_u", "_id").offset(n - 1).limit(1).first()
    chosen = keyed.filter(
        (F.col("_u") < cut["_u"]) | ((F.col("_u") == cut["_u"]) & (F.col("_id") <= cut["_id"]))
    )
    return chosen.drop("_u", "_id")


def vectorize_terms(
    corpus: DataFrame, min_posts: int = DEFAULT_MIN_POSTS, cap: int = DEFAULT_VOCAB_CAP
) -> DataFrame:
    """The vocabulary: terms in at least min_posts rows, the cap most frequent, ties by term.

    One explode emits each occurrence and each distinct term of a row, so term and document
    counts come from one map-side-combined aggregate.
    """
    ft = F.col("filtered_tokens")
    marks = F.concat(
        F.transform(ft, lambda t: F.struct(t.alias("term"), F.lit(1).alias("o"), F.lit(0).alias("d"))),
        F.transform(F.array_distinct(ft), lambda t: F.struct(t.alias("term"), F.lit(0).alias("o"), F.lit(1).alias("d"))),
    )
    counts = (
        corpus.select(F.explode(marks).alias("m"))
        .groupBy(F.col("m.term").alias("term"))
        .agg(F.sum("m.o").cast("bigint").alias("term_count"), F.sum("m.d").cast("bigint").alias("doc_count"))
        .filter(F.col("doc_count") >= min_posts)
    )
    ranked = top_k(counts, "term_count", ["term"], cap)
    return ranked.select(
        (F.col("rank") - 1).cast("int").alias("term_index"), "term", "term_count", "doc_count"
    )


def vocabulary_list(vocab: DataFrame, cap: int = DEFAULT_VOCAB_CAP) -> list[str]:
    """The vocabulary in term_index order; bounded by the cap."""
    rows = vocab.orderBy("term_index").select("term").limit(cap).collect()
    return [r[0] for r in rows]


def vectorizer(vocabulary: list[str]) -> CountVectorizerModel:
    return CountVectorizerModel.from_vocabulary(vocabulary, inputCol="filtered_tokens", outputCol="features")


def fit_lda(
    features: DataFrame,
    k: int = DEFAULT_TOPICS,
    max_iter: int = DEFAULT_ITERATIONS,
    seed: int = DEFAULT_SEED,
    optimizer: str = "online",
    subsampling_rate: float = 0.05,
) -> LDAModel:
    lda = LDA(
        k=k,
        maxIter=max_iter,
        seed=seed,
        optimizer=optimizer,
        subsamplingRate=subsampling_rate,
        featuresCol="features",
        topicDistributionCol="topicDistribution",
    )
    return lda.fit(features)


def topic_term_weights(model: LDAModel, vocab_size: int) -> DataFrame:
    """One row per topic: term_weights indexed by term_index, non-negative, summing to 1."""
    desc = model.describeTopics(maxTermsPerTopic=vocab_size)
    pairs = F.array_sort(
        F.arrays_zip(F.col("termIndices").alias("i"), F.col("termWeights").alias("w"))
    )
    return desc.select(
        F.col("topic").cast("int").alias("topic"),
        F.transform(pairs, lambda p: p["w"]).alias("term_weights"),
    )


def describe_topics(weights: DataFrame, vocab: DataFrame, n_terms: int = 10) -> DataFrame:
    """Per topic, its n_terms heaviest terms as words, heaviest first, ties by term_index."""
    exploded = weights.select("topic", F.posexplode("term_weights").alias("term_index", "weight"))
    best = per_group_top_k(exploded, "topic", "weight", ["term_index"], n_terms)
    # The vocabulary is bounded by its cap, so it is broadcast.
    named = best.join(F.broadcast(vocab.select("term_index", "term")), "term_index")
    grouped = named.groupBy("topic").agg(
        F.array_sort(F.collect_list(F.struct("rank", "term", "weight"))).alias("r")
    )
    return grouped.select(
        "topic",
        F.transform("r", lambda x: x["term"]).alias("terms"),
        F.transform("r", lambda x: x["weight"]).alias("weights"),
    )


def dominant_topic(mixture: Column) -> Column:
    """Zero-based index of the first largest entry; null for a null or empty array."""
    return F.when(F.size(mixture) > 0, F.array_position(mixture, F.array_max(mixture)) - 1).cast("int")


def infer_topics(features: DataFrame, model: LDAModel, k: int) -> DataFrame:
    """Add topic_distribution (array) and main_topic to rows with features.

    A post without vocabulary terms has no evidence, so its mixture is the symmetric prior's
    mean, 1/k for every topic, rather than all zeros.
    """
    out = model.transform(features)
    arr = vector_to_array(F.col("topicDistribution"))
    total = F.aggregate(arr, F.lit(0.0), lambda a, x: a + x)
    mix = F.when(total > 0, arr).otherwise(F.array_repeat(F.lit(1.0 / k), k))
    return out.withColumn("topic_distribution", mix).drop("topicDistribution").withColumn(
        "main_topic", dominant_topic(F.col("topic_distribution"))
    )


def prior_topics(df: DataFrame, k: int) -> DataFrame:
    """infer_topics without a model: no post has a vocabulary term."""
    mixture = F.array_repeat(F.lit(1.0 / k), k)
    return df.withColumn("topic_distribution", mixture).withColumn("main_topic", dominant_topic(F.col("topic_distribution")))


def topic_counts(inferred: DataFrame) -> DataFrame:
    return inferred.groupBy(F.col("main_topic").alias("topic")).agg(F.count(F.lit(1)).alias("occurrences"))


def top_topics(inferred_sample: DataFrame, described: DataFrame, k: int = 10) -> DataFrame:
    """The k topics dominating most rows, ties by topic, with their terms."""
    best = top_k(topic_counts(inferred_sample), "occurrences", ["topic"], k)
    return best.join(F.broadcast(described.select("topic", "terms")), "topic", "left").select(
        "topic", "occurrences", "terms"
    ).orderBy(F.col("occurrences").desc(), "topic")


def top_topic_examples(inferred_sample: DataFrame, k: int = 10, also: tuple[str, ...] = ()) -> DataFrame:
    """k rows of the most common main topic (ties to the smaller), heaviest in that topic first."""
    winner = top_k(topic_counts(inferred_sample), "occurrences", ["topic"], 1).select(
        F.col("topic").alias("main_topic")
    )
    rows = inferred_sample.join(F.broadcast(winner), "main_topic", "left_semi")
    weight = F.get(F.col("topic_distribution"), F.col("main_topic"))
    return (
        rows.orderBy(weight.desc(), F.col("tweet_id").asc_nulls_last())
        .limit(k)
        .select("tweet_id", "text", "tokens", "filtered_tokens", "topic_distribution", "main_topic", *also)
    )


def topic_daily_trend(inferred: DataFrame) -> DataFrame:
    return inferred.groupBy("day", "main_topic").agg(F.count(F.lit(1)).alias("posts"))


def topic_sentiment(inferred_scored: DataFrame) -> DataFrame:
    """Per main topic: rows, mean sentiment and counts below -0.3333 and above 0.3333."""
    s = F.col("sentiment")
    return inferred_scored.groupBy("main_topic").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg(s).alias("mean_sentiment"),
        F.count_if(s < -0.3333).alias("negative"),
        F.count_if(s > 0.3333).alias("positive"),
    )


def daily_keywords(corpus: DataFrame, k: int = 10) -> DataFrame:
    """The k terms of each day that its posts contain most beyond what all other days' posts do.

    score is the log-likelihood ratio of the two shares of posts, rounded to 6 places. A corpus of
    one day has no other days and gives nothing.
    """
    posts = corpus.groupBy("day").agg(F.count("*").alias("n"))
    days = posts.withColumn("all_n", F.sum("n").over(Window.partitionBy())).where("all_n > n")  # one row for each day
    used = corpus.select("day", F.explode(F.array_distinct("filtered_tokens")).alias("term")).groupBy("day", "term").agg(F.count("*").alias("posts"))
    both = used.withColumn("all_posts", F.sum("posts").over(Window.partitionBy("term"))).join(F.broadcast(days), "day")
    a, n = F.col("posts").cast("double"), F.col("n").cast("double")
    b, m, p = F.col("all_posts") - a, F.col("all_n") - n, F.col("all_posts") / F.col("all_n")
    score = 2 * (a * F.log(a / (n * p)) + F.when(b > 0, b * F.log(b / (m * p))).otherwise(0.0))
    scored = both.where(a / n > b / m).select("day", "term", "posts", F.round(score, 6).alias("score"))
    return per_group_top_k(scored, "day", "score", ["term"], k).select("day", "rank", "term", "posts", "score")


def is_held_out(share: int = 10, seed: int = DEFAULT_SEED) -> Column:
    """True for a random one of `share` posts; rows with the same id go together."""
    return F.pmod(F.xxhash64(F.lit(seed), "tweet_id"), F.lit(share)) == 0


def held_out_quality(features: DataFrame, model: LDAModel, k: int) -> tuple[float | None, float | None]:
    """How well a model fits posts it has not seen: log perplexity per term, and the largest topic's share.

    features has the posts with a vocabulary term; both are null without any.
    """
    counts = [r["occurrences"] for r in topic_counts(infer_topics(features, model, k)).collect()]  # k rows at most
    return (model.logPerplexity(features), max(counts) / sum(counts)) if counts else (None, None)


def load_model(path: str) -> LocalLDAModel:
    return LocalLDAModel.load(path)


# Reference SQL for DuckDB (views posts, stopwords): the corpus and its vocabulary rule.

TOPIC_CORPUS_SQL = _CLEAN_CTE[:-1] + (
    ", sw AS (SELECT list(word) AS words FROM stopwords),"
    " base AS (SELECT tweet_id, day, regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(text,"
    " '@[A-Za-z0-9_]+', '', 'g')), 'http\\S+', '', 'g'), 'www\\S+', '', 'g'), '[^A-Za-z_ \\t\\n\\x0B\\f\\r]', '', 'g')"
    " AS text FROM clean WHERE lang = 'en' AND retweeted = false),"
    " toks AS (SELECT tweet_id, day, text, regexp_extract_all(text, '[^ \\t\\n\\x0B\\f\\r]+') AS tokens FROM base),"
    " corpus AS (SELECT tweet_id, day, text, tokens, list_filter(tokens, lambda t: NOT list_contains(sw.words, t))"
    " AS filtered_tokens FROM toks, sw)\n"
    "SELECT * FROM corpus WHERE len(filtered_tokens) >= 5"
)
VECTORIZE_TERMS_SQL = TOPIC_CORPUS_SQL.replace(
    "SELECT * FROM corpus WHERE len(filtered_tokens) >= 5",
    ", kept AS (SELECT row_number() OVER () AS rid, filtered_tokens FROM corpus WHERE len(filtered_tokens) >= 5),"
    " terms AS (SELECT rid, unnest(filtered_tokens) AS term FROM kept),"
    " counts AS (SELECT term, count(*)::BIGINT AS term_count, count(DISTINCT rid)::BIGINT AS doc_count FROM terms"
    " GROUP BY term HAVING count(DISTINCT rid) >= 10)\n"
    "SELECT CAST(row_number() OVER (ORDER BY term_count DESC, term) - 1 AS INT) AS term_index, term, term_count,"
    " doc_count FROM counts ORDER BY term_count DESC, term LIMIT 134892",
)
DAILY_KEYWORDS_SQL = TOPIC_CORPUS_SQL.replace(
    "SELECT * FROM corpus WHERE len(filtered_tokens) >= 5",
    ", kept AS (SELECT day, list_distinct(filtered_tokens) AS terms FROM corpus WHERE len(filtered_tokens) >= 5),"
    " days AS (SELECT day, count(*)::DOUBLE AS n, (SELECT count(*) FROM kept) - count(*) AS m FROM kept GROUP BY day),"
    " uses AS (SELECT day, term, count(*)::BIGINT AS a FROM (SELECT day, unnest(terms) AS term FROM kept) GROUP BY day, term),"
    " both_ AS (SELECT *, sum(a) OVER (PARTITION BY term) - a AS b FROM uses JOIN days USING (day) WHERE m > 0),"
    " scored AS (SELECT day, term, a AS posts, round(2 * (a * ln(a / (n * ((a + b) / (n + m)))) + CASE WHEN b > 0"
    " THEN b * ln(b / (m * ((a + b) / (n + m)))) ELSE 0 END), 6) AS score FROM both_ WHERE a / n > b / m)\n"
    "SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, term) AS INT) AS rank, term, posts, score"
    " FROM scored QUALIFY row_number() OVER (PARTITION BY day ORDER BY score DESC, term) <= 10",
)
