import datetime as dt

from pyspark.sql import functions as F

from builders import raw_rows
from postscope.operators import metrics as M
from postscope.operators import rankings as R
from postscope.operators import search as S
from postscope.operators.cleaning import clean_posts
from postscope.plans import jobs


def _clean(spark, rows):
    return clean_posts(raw_rows(spark, rows))


def test_handle_search_strips_leading_at(spark):
    df = _clean(spark, [{"tweet_id": "1", "screen_name": "ann"}, {"tweet_id": "2", "screen_name": "Ann"}])
    assert [r.tweet_id for r in S.posts_by_user(df, "@@ann").collect()] == ["1"]


def test_hashtag_search_is_substring_and_case_blind(spark):
    df = _clean(
        spark,
        [
            {"tweet_id": "1", "hashtags": '["VoteEarly"]'},
            {"tweet_id": "2", "hashtags": "NA"},
            {"tweet_id": "3", "hashtags": None},
        ],
    )
    assert [r.tweet_id for r in S.posts_by_hashtag(df, "#Vote").collect()] == ["1"]
    assert [r.tweet_id for r in S.posts_by_hashtag(df, "na").collect()] == ["2"]
    assert S.posts_by_hashtag(df, "#Vote", exact=True).count() == 0


def test_keyword_and_kind(spark):
    df = _clean(
        spark,
        [
            {"tweet_id": "1", "text": "voters here", "retweeted": False},
            {"tweet_id": "2", "text": "Vote now", "retweeted": None},
            {"tweet_id": "3", "text": "RT @a: vote", "retweeted": False},
        ],
    )
    assert sorted(r.tweet_id for r in S.posts_by_keyword(df, "vote").collect()) == ["1", "3"]
    assert [r.tweet_id for r in S.posts_by_kind(df, "original").collect()] == ["1"]
    assert [r.tweet_id for r in S.posts_by_kind(df, "repost").collect()] == ["3"]


def test_user_count_keeps_one_null(spark):
    df = _clean(spark, [{"user_id_str": "1"}, {"user_id_str": "1"}, {"user_id_str": None}])
    assert M.count_users(df).first().users == 2
    assert M.count_users(df, skip_missing=True).first().users == 1


def test_hashtag_pieces_are_raw(spark):
    df = _clean(spark, [{"hashtags": h} for h in ['["a"]', '["a", "b"]', '["b", "a"]', "NA"]])
    assert M.count_hashtag_pieces(df).first().pieces == 6
    assert M.count_hashtag_pieces(df, normalize=True).first().pieces == 2


def test_day_counts_and_calendar(spark):
    df = _clean(
        spark,
        [
            {"created_at": "2020-10-01 01:00:00"},
            {"created_at": "2020-10-01 02:00:00"},
            {"created_at": "2020-10-03 02:00:00"},
        ],
    )
    assert M.count_on_day(df, "2020-10-01").first().posts == 2
    assert M.count_on_day(df, "2020-10-02").first().posts == 0
    assert M.count_between(df, "2020-10-03", "2020-10-01").first().posts == 0
    cal = [(r.date, r.total_tweets) for r in M.daily_calendar(spark, df, "2020-10-01", "2020-10-03").collect()]
    assert cal == [(dt.date(2020, 10, 1), 2), (dt.date(2020, 10, 2), 0), (dt.date(2020, 10, 3), 1)]
    assert M.daily_calendar(spark, df, "2020-10-03", "2020-10-01").count() == 0


def test_rankings_break_ties_by_key_and_cut_at_k(spark):
    df = _clean(spark, [{"screen_name": n} for n in ["b", "a", "c", "c", "d"]])
    got = [(r.rank, r.screen_name, r.posts) for r in R.top_active_users(df, k=3).collect()]
    assert got == [(1, "c", 2), (2, "a", 1), (3, "b", 1)]


def test_engagement_sum_does_not_overflow(spark):
    big = 2_000_000_000
    df = _clean(
        spark,
        [
            {"tweet_id": "1", "favorite_count": big, "retweet_count": big},
            {"tweet_id": "2", "favorite_count": 5, "retweet_count": 5},
        ],
    )
    assert [r.tweet_id for r in R.top_posts_by_engagement(df).collect()] == ["1", "2"]


def test_study_invariants(spark, data_root):
    tables = f"{data_root}/sf0.01"
    clean = jobs.clean_posts(spark, tables)
    total = clean.count()
    assert M.daily_counts(clean).agg(F.sum("total_tweets")).first()[0] == total
    active = {r.screen_name: r.posts for r in R.user_activity_summary(clean).collect()}
    for r in R.top_posters(clean).collect() + R.top_reposters(clean).collect():
        assert active[r.screen_name] >= r.posts
    for r in R.top_posts_by_likes(clean).collect():
        assert r.retweeted is False
    audit = jobs.cleaning_audit(spark, tables).agg(F.sum("rows_read"), F.sum("rows_kept")).first()
    assert audit[1] == total and audit[0] >= audit[1]


def _bursts_by_brute_force(rows, window_hours=24, factor=3.0, min_uses=3):
    """Every (tag, hour) pair compared with every earlier hour of the same tag, in plain Python."""
    uses = {}
    for r in rows:
        for tag in r["tags"]:
            hour = dt.datetime.strptime(r["created_at"][:13], "%Y-%m-%d %H")
            uses[(tag, hour)] = uses.get((tag, hour), 0) + 1
    out = set()
    for (tag, hour), n in uses.items():
        trailing = sum(
            m
            for (t, h), m in uses.items()
            if t == tag and dt.timedelta(hours=1) <= hour - h <= dt.timedelta(hours=window_hours)
        )
        burst = n >= min_uses and n * window_hours >= factor * trailing
        out.add((tag, hour.strftime("%Y-%m-%d %H:00:00"), n, trailing, burst))
    return out
