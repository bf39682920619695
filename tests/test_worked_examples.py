"""Queries on a few posts made up for the tests, with results worked out by hand."""

import datetime as dt

import pytest

from builders import raw_rows
from postscope.operators import metrics as M
from postscope.operators import quality as Q
from postscope.operators import rankings as R
from postscope.operators.cleaning import clean_posts

ONE, TWO = dt.date(2020, 10, 1), dt.date(2020, 10, 2)
POSTS = [
    {"tweet_id": "1", "created_at": "2020-10-01 09:00:00", "hashtags": '["b", "a", "b"]', "favorite_count": 5, "in_reply_to_screen_name": "zoe", "place_name": "Rome"},
    {"tweet_id": "2", "created_at": "2020-10-01 08:00:00", "hashtags": '["a", "b"]', "favorite_count": 9, "in_reply_to_screen_name": "amy", "text": "first"},
    {"tweet_id": "3", "created_at": "2020-10-01 07:00:00", "hashtags": "a A", "favorite_count": 5, "in_reply_to_screen_name": "amy", "lang": "fr"},
    {"tweet_id": "4", "created_at": "2020-10-01 07:30:00", "hashtags": None, "favorite_count": 1, "in_reply_to_screen_name": None},
    {"tweet_id": "5", "created_at": "2020-10-02 07:00:00", "hashtags": "a", "favorite_count": 99, "text": "RT @ann: first", "retweeted": False},
    {"tweet_id": "6", "created_at": "2020-10-02 06:00:00", "hashtags": "NA", "retweeted": None, "in_reply_to_screen_name": "zoe"},
    {"tweet_id": "6", "created_at": "2020-10-02 06:00:00", "hashtags": "NA", "retweeted": None, "in_reply_to_screen_name": "zoe"},
]


@pytest.fixture(scope="module")
def clean(spark):
    return clean_posts(raw_rows(spark, POSTS))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_mean_sentiment_of_tags(spark):
    from postscope.operators.sentiment import hashtag_sentiment

    scored = spark.createDataFrame([("a b a", 0.6), ("a", -0.3), ("NA", 1.0), (None, 1.0)], "hashtags string, sentiment double")
    got = {r.hashtag: (r.posts, round(r.mean_sentiment, 9)) for r in hashtag_sentiment(scored).collect()}
    assert got == {"#a": (3, 0.3), "#b": (1, 0.6)}


def test_most_liked_originals_of_each_day(clean):
    # Post 5 is a repost by its text, and an unknown flag is no original.
    assert [(r.day, r["rank"], r.tweet_id, r.favorite_count) for r in R.top_posts_per_day(clean).orderBy("day", "rank").collect()] == [
        (ONE, 1, "2", 9),
        (ONE, 2, "1", 5),
        (ONE, 3, "3", 5),
    ]


def test_languages_by_day(clean):
    assert _rows(M.language_day_counts(clean)) == [(ONE, "en", 3, 3, 0), (ONE, "fr", 1, 1, 0), (TWO, "en", 3, 0, 1)]


def test_handles_replied_to(clean):
    assert [tuple(r) for r in R.top_reply_targets(clean).orderBy("rank").collect()] == [(1, "zoe", 3), (2, "amy", 2)]


def test_places_by_day(clean):
    assert _rows(M.place_daily_counts(clean)) == [(ONE, "NA", 3), (ONE, "Rome", 1), (TWO, "NA", 3)]


def test_defects_of_files(spark):
    one, two = "posts_oct_1_a.csv", "posts_oct_2_a.csv"
    raw = raw_rows(
        spark,
        [
            {"source_file": one, "created_at": "2020-10-01 09:00:00"},
            {"source_file": one, "created_at": "2020-10-03 09:00:00", "text": "RT @ann: hi"},
            {"source_file": one, "created_at": "2020-02-30 09:00:00", "text": None, "lang": "und"},
            {"source_file": one, "created_at": None, "place_name": None, "retweet_count": None, "lang": None},
            {"source_file": two, "created_at": "2020-10-02 9:00:00", "text": "RT @ann: hi", "retweeted": True, "favorite_count": None},
        ],
    )
    names = ("source_file", "rows", "bad_time", "no_text", "bad_lang", "no_place", "null_reposts", "null_likes", "flag_fixed", "late")
    assert _rows(Q.ingest_quality_report(raw).select(*names)) == [(one, 4, 2, 1, 2, 1, 1, 0, 1, 1), (two, 1, 1, 0, 0, 0, 0, 1, 0, 0)]


def test_files_without_a_day_are_refused(spark, scratch):
    from postscope.plans import jobs

    raw_rows(spark, [{"source_file": "posts_oct_x_a.csv"}]).write.parquet(f"{scratch}/posts.parquet")
    with pytest.raises(Exception, match="posts_oct_x_a.csv"):
        jobs.clean_posts(spark, scratch).count()
