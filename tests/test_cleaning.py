import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import raw_rows
from postscope.functions.timestamps import is_valid_timestamp
from postscope.operators.cleaning import clean_posts, validate_source_files
from postscope.plans.tables import read_clean_table, rows_to_store, write_clean_table
from postscope.schema import CLEAN_COLUMNS


def test_timestamp_shapes(spark):
    cases = {
        "2020-10-01 10:00:00": True,
        "2024-01-01": False,
        "2024-01-01T10:00:00": False,
        "2024-01-01 10:00:00.123": False,
        "2024-1-1 1:2:3": False,
        "2024-02-30 10:00:00": False,
        "2020-10-01 24:00:00": False,
        "2020-10-01 10:00:00\n": False,
        " 2020-10-01 10:00:00": False,
        "": False,
        None: False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r[0]: r[1] for r in df.select("c", is_valid_timestamp(F.col("c"))).collect()}
    assert got == cases


def test_repair_uses_file_day_and_one_time_per_file(spark):
    raw = raw_rows(
        spark,
        [
            {"tweet_id": "1", "created_at": None, "source_file": "posts_day_5_all.csv"},
            {"tweet_id": "2", "created_at": "not a date", "source_file": "posts_day_5_all.csv"},
            {"tweet_id": "3", "created_at": "2020-09-30 23:00:00", "source_file": "posts_day_5_all.csv"},
            {"tweet_id": "4", "created_at": None, "source_file": "posts_day_12_all.csv"},
        ],
    )
    rows = {r.tweet_id: r for r in clean_posts(raw).collect()}
    assert rows["1"].created_at == rows["2"].created_at
    assert rows["1"].created_at.startswith("2020-10-05 ")
    assert rows["1"].day == dt.date(2020, 10, 5)
    assert rows["3"].created_at == "2020-09-30 23:00:00" and rows["3"].day == dt.date(2020, 9, 30)
    assert rows["4"].created_at.startswith("2020-10-12 ")
    assert is_valid_timestamp(F.lit(rows["1"].created_at)) is not None


def test_file_without_day_is_rejected_even_when_times_are_valid(spark):
    raw = raw_rows(spark, [{"source_file": "posts.csv"}])
    with pytest.raises(ValueError):
        validate_source_files(raw)
    raw = raw_rows(spark, [{"source_file": "posts_oct_late_p00.csv"}, {"source_file": "a_b_5.csv"}])
    with pytest.raises(ValueError):
        validate_source_files(raw)
    validate_source_files(raw_rows(spark, [{"source_file": "posts_oct_31_p00.csv"}]))


def test_language_text_and_place_filters(spark):
    raw = raw_rows(
        spark,
        [
            {"tweet_id": "en", "lang": "en"},
            {"tweet_id": "und", "lang": "und"},
            {"tweet_id": "EN", "lang": "EN"},
            {"tweet_id": "zh", "lang": "zh-cn"},
            {"tweet_id": "nul", "lang": None},
            {"tweet_id": "nl", "lang": "en\n"},
            {"tweet_id": "notext", "text": None},
            {"tweet_id": "naplace", "place_name": "NA"},
            {"tweet_id": "noplace", "place_name": None},
        ],
    )
    kept = sorted(r.tweet_id for r in clean_posts(raw).collect())
    assert kept == ["en", "naplace"]


def test_repost_flag_and_counts(spark):
    raw = raw_rows(
        spark,
        [
            {"tweet_id": "a", "text": "modern ART @ noon", "retweeted": False},
            {"tweet_id": "b", "text": "rt @a lower case", "retweeted": None},
            {"tweet_id": "c", "text": "RT @x: copied", "retweeted": None, "retweet_count": None, "favorite_count": None},
            {"tweet_id": "d", "text": "plain", "retweeted": True},
        ],
    )
    rows = {r.tweet_id: r for r in clean_posts(raw).collect()}
    assert rows["a"].retweeted is True
    assert rows["b"].retweeted is None
    assert rows["c"].retweeted is True and rows["c"].retweet_count == 0 and rows["c"].favorite_count == 0
    assert rows["d"].retweeted is True


def test_values_pass_unchanged_and_repeats_stay(spark):
    text = "  lead and trail\twith\ttabs \n and a newline &amp; \"quotes\" 🤔  "
    raw = raw_rows(spark, [{"text": text, "hashtags": '["Vote", "vote"]'}] * 3)
    rows = clean_posts(raw).collect()
    assert len(rows) == 3 and all(r.text == text for r in rows)
    assert list(clean_posts(raw).columns) == CLEAN_COLUMNS


def test_cleaning_is_idempotent(spark, data_root):
    from postscope.plans.tables import raw_posts

    raw = raw_posts(spark, f"{data_root}/odd")
    once = clean_posts(raw, keep_source_file=True)
    twice = clean_posts(once.select(*[F.lit(None).cast("string").alias(c) if c in ("location", "place_lat", "place_lon") else F.col(c) for c in raw.columns]))
    assert once.drop("source_file").exceptAll(twice).count() == 0
    assert twice.exceptAll(once.drop("source_file")).count() == 0


def test_clean_table_is_stored_without_a_shuffle(spark, scratch):
    raw = raw_rows(spark, [{"tweet_id": str(i), "created_at": f"2020-10-0{i % 3 + 1} 10:00:00"} for i in range(30)])
    raw.write.parquet(f"{scratch}/raw")
    raw = spark.read.parquet(f"{scratch}/raw")
    assert write_clean_table(raw, f"{scratch}/clean") == {"rows_read": 30, "rows_kept": 30}
    assert read_clean_table(spark, f"{scratch}/clean").groupBy("day").count().count() == 3
    plan = rows_to_store(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "FileScan" in plan
