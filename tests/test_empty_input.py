"""Every query runs on posts of which none is left after cleaning, and on no posts at all."""

import pytest

from builders import raw_rows
from postscope.__main__ import _queries


@pytest.fixture(params=["no posts", "none survives"])
def empty_tables(request, spark, data_root, scratch):
    rows = raw_rows(spark, [{"tweet_id": "1", "lang": "und"}, {"tweet_id": "2", "text": None}])
    (rows.limit(0) if request.param == "no posts" else rows).write.parquet(f"{scratch}/posts.parquet")
    for name in ("landings", "lexicon", "lexicon_full", "modifiers", "stopwords"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    return scratch


#: Where no post is read at all, those that read posts in different ways.
SOME = ("clean_posts", "count_posts", "count_on_day", "count_users", "daily_calendar", "sentiment_distribution", "describe_topics", "top_topics", "range_dashboard", "stream_clean_posts", "write_rankings", "cleaning_audit")


def test_queries_run(spark, empty_tables, request):
    failed, rows = {}, {}
    for name, query in _queries().items():
        if name in SOME or "none survives" in request.node.name:
            try:
                rows[name] = query(spark, empty_tables).collect()
            except Exception as e:
                failed[name] = str(e)[:300]
    assert not failed
    assert rows["count_posts"][0].posts == rows["count_on_day"][0].posts == rows["count_users"][0].users == 0
    assert [r.total_tweets for r in rows["daily_calendar"]] == [0] * 31
    assert {r.posts for r in rows["sentiment_distribution"]} == {0} and {r.value for r in rows["range_dashboard"]} == {0}
    assert len(rows["describe_topics"]) == 25 and not rows["top_topics"] and not rows["clean_posts"]
