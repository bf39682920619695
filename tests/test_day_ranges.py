"""Dashboard numbers of day ranges against the study's own results over the posts of each range."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import raw_rows
from postscope.operators import day_ranges as D
from postscope.operators.cleaning import clean_posts
from postscope.operators.search import posts_between
from postscope.plans import study


def test_made_posts(spark):
    """A leader of a long range who leads no single day, days without posts, and a missing author."""
    rows = [{"tweet_id": f"{d}-{who}-{i}", "created_at": f"2020-10-{d:02} 10:00:00", "screen_name": who, "user_id_str": None if who == "steady" else who, "text": "x", "hashtags": "NA"}
            for d in (1, 2, 3, 5) for who, n in [("steady", 2), *((f"day{d}-{j}", 3) for j in range(10))] for i in range(n)]
    clean = clean_posts(raw_rows(spark, rows)).cache()
    scored = clean.withColumn("sentiment", F.lit(0.0))
    got = D.range_dashboard(D.summarise_days(clean, scored), "2020-10-01", "2020-10-06").collect()
    value = lambda a, b, result, rank=1: next(((r.name, r.value) for r in got if (r.first_day.day, r.last_day.day, r.result, r["rank"]) == (a, b, result, rank)), None)
    assert value(1, 2, "top_active_users") == ("steady", 4) and value(1, 5, "top_active_users") == ("steady", 8)
    assert value(1, 1, "top_active_users") == ("day1-0", 3) and value(1, 1, "top_active_users", 11) is None
    assert [value(a, b, "total_unique_users")[1] for a, b in ((1, 1), (1, 5), (3, 4), (4, 4), (6, 6))] == [11, 41, 11, 0, 0]
    assert value(4, 4, "top_active_users") is None and value(4, 4, "total_tweets") == (None, 0) and value(1, 6, "neutral_comments_count") == (None, 128)
    assert D.range_dashboard(D.summarise_days(clean, scored), "2020-10-06", "2020-10-01").count() == 0
