from collections import Counter

import pytest
from pyspark.sql import functions as F

from builders import raw_rows
from postscope.operators import topics as TP
from postscope.operators.cleaning import clean_posts
from postscope.plans import jobs


def test_dominant_topic(spark):
    df = spark.createDataFrame([([0.4, 0.4, 0.2],), ([0.0, 0.0],), ([],), (None,)], "a array<double>")
    got = [r[0] for r in df.select(TP.dominant_topic(F.col("a"))).collect()]
    assert got == [0, 0, None, None]


def test_corpus_text_rules(spark):
    raw = raw_rows(
        spark,
        [
            {"tweet_id": "1", "text": "Don't &amp; café 1st word_x here now again"},
            {"tweet_id": "2", "text": "one two three four", "lang": "en"},
            {"tweet_id": "3", "text": "same same same same same"},
            {"tweet_id": "4", "text": "english words but not english at all", "lang": "fr"},
        ],
    )
    corpus = TP.topic_corpus(clean_posts(raw), ["the", "a"])
    rows = {r.tweet_id: r for r in corpus.collect()}
    assert rows["1"].text == "dont amp caf st word_x here now again"
    assert rows["1"].tokens == ["dont", "amp", "caf", "st", "word_x", "here", "now", "again"]
    assert "2" not in rows and "4" not in rows
    assert rows["3"].filtered_tokens == ["same"] * 5


def test_stop_words_removed_exactly(spark):
    raw = raw_rows(spark, [{"text": "I'm dont THE the alpha beta gamma delta epsilon"}])
    corpus = TP.topic_corpus(clean_posts(raw), ["the", "i'm", "im"])
    assert corpus.first().filtered_tokens == ["dont", "alpha", "beta", "gamma", "delta", "epsilon"]


def test_sample_is_exact_and_without_replacement(spark):
    base = spark.range(5000).select(F.col("id").cast("string").alias("tweet_id"))
    doubled = base.unionByName(base)
    stored = doubled.checkpoint()
    sample = TP.sample_posts(stored, 777, seed=7).collect()
    assert len(sample) == 777
    assert max(Counter(r.tweet_id for r in sample).values()) <= 2
    assert TP.sample_posts(stored, 20000).count() == 10000


def test_sample_is_uniform_across_halves(spark):
    df = spark.range(20000).select(F.col("id")).checkpoint()
    picks = [r.id for r in TP.sample_posts(df, 4000, seed=11).collect()]
    low = sum(1 for p in picks if p < 10000)
    assert 1800 < low < 2200


def test_vocabulary_against_direct_count(spark):
    rows = [(["a", "b", "a"],), (["b", "c"],), (["a"],), (["c", "c", "d"],), (["a", "b"],)]
    df = spark.createDataFrame(rows, "filtered_tokens array<string>")
    vocab = [(r.term_index, r.term, r.term_count, r.doc_count) for r in TP.vectorize_terms(df, min_posts=2, cap=2).collect()]
    term = Counter(t for (ts,) in rows for t in ts)
    docs = Counter(t for (ts,) in rows for t in set(ts))
    kept = sorted((t for t in term if docs[t] >= 2), key=lambda t: (-term[t], t))[:2]
    assert vocab == [(i, t, term[t], docs[t]) for i, t in enumerate(kept)]


@pytest.fixture(scope="module")
def study(spark, data_root):
    from postscope.plans.topic_study import topic_study

    return topic_study(spark, f"{data_root}/sf0.01")


def test_fitted_topics_obey_their_laws(spark, study):
    weights = study.term_weights().collect()
    assert sorted(r.topic for r in weights) == list(range(25))
    for r in weights:
        assert len(r.term_weights) == len(study.vocabulary)
        assert min(r.term_weights) >= 0 and abs(sum(r.term_weights) - 1) < 1e-6
    for r in study.described().collect():
        assert len(r.terms) == 10 and all(a >= b for a, b in zip(r.weights, r.weights[1:]))


def test_inference_and_rollups(spark, data_root, study):
    tables = f"{data_root}/sf0.01"
    inferred = jobs.infer_topics(spark, tables).collect()
    assert len(inferred) == study.corpus.count()
    for r in inferred[:500]:
        assert len(r.topic_distribution) == 25 and abs(sum(r.topic_distribution) - 1) < 1e-6
        assert r.main_topic == r.topic_distribution.index(max(r.topic_distribution))
    top = jobs.top_topics(spark, tables).collect()
    assert sum(r.occurrences for r in top) <= study.sample.count()
    assert [r.occurrences for r in top] == sorted((r.occurrences for r in top), reverse=True)
    examples = jobs.top_topic_examples(spark, tables).collect()
    assert len(examples) == min(10, top[0].occurrences) and {r.main_topic for r in examples} == {top[0].topic}
    trend = jobs.topic_daily_trend(spark, tables).agg(F.sum("posts")).first()[0]
    assert trend == len(inferred)
    sentiment = jobs.topic_sentiment(spark, tables).agg(F.sum("posts")).first()[0]
    assert sentiment == len(inferred)


def test_the_sample_is_reused(spark, data_root):
    tables = f"{data_root}/sf0.01"
    a = jobs.sample_posts(spark, tables).select("tweet_id", "text")
    b = jobs.sample_posts(spark, tables).select("tweet_id", "text")
    assert a.exceptAll(b).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_examples_read_the_topics_of_the_sample(spark, data_root):
    tables = f"{data_root}/sf0.001"
    for df in (jobs.top_topic_examples(spark, tables), jobs.top_topics(spark, tables)):
        assert "UDF(" not in _plan(df)


def test_tokens_of_a_post_are_worked_out_once(spark):
    posts = spark.createDataFrame([("1", "one two three four five"), ("2", "one two")], "tweet_id string, text string")
    corpus = TP.corpus_from_prepared(posts.where("tweet_id is not null"), ["zero"])
    assert [r["tweet_id"] for r in corpus.collect()] == ["1"]
    assert _plan(corpus).count("UDF(") == 1
