import datetime as dt
import os

from pyspark.sql import functions as F

from builders import raw_rows
from csvfiles import write_export
from postscope.operators import metrics as M
from postscope.operators.cleaning import clean_posts
from postscope.operators.current import merge_current_posts, with_capture_day
from postscope.schema import CLEAN_COLUMNS
from postscope.sources.landing import by_file, current_clean_table, deliveries_per_batch, ingest_landings, rejected_deliveries
from postscope.sources.posts import read_posts
from postscope.streaming import jobs as SJ
from postscope.streaming.sources import post_file_stream

FILES = {
    "posts_oct_1_a.csv": [
        {"tweet_id": "1", "created_at": "2020-10-01 10:15:00", "hashtags": '["Vote"]'},
        {"tweet_id": "2", "created_at": None, "text": "RT @ann: good", "screen_name": "bob"},
        {"tweet_id": "2", "created_at": None, "text": "RT @ann: good", "screen_name": "bob"},
    ],
    "posts_oct_2_a.csv": [
        {"tweet_id": "3", "created_at": "2020-09-30 23:59:59", "hashtags": '["Vote", "vote"]', "text": "great day!"},
        {"tweet_id": "4", "lang": "und"},
    ],
    "posts_oct_3_a.csv": [
        {"tweet_id": "5", "created_at": "2020-10-01 10:45:00", "hashtags": '["Vote"]', "text": "bad  news"},
        {"tweet_id": "6", "created_at": "bad", "screen_name": "cat", "favorite_count": 7},
    ],
}


def _stage(folder, names):
    for n in names:
        write_export(folder, n, FILES[n])


def test_stream_restart_neither_loses_nor_doubles(spark, scratch):
    src, out, ck = (os.path.join(scratch, p) for p in ("src", "out", "ck"))
    _stage(src, ["posts_oct_1_a.csv", "posts_oct_2_a.csv"])
    SJ.run_to_end(SJ.start_clean_posts(post_file_stream(spark, src, max_files_per_trigger=1), out, ck))
    SJ.run_to_end(SJ.start_clean_posts(post_file_stream(spark, src, max_files_per_trigger=1), out, ck))
    _stage(src, ["posts_oct_3_a.csv"])
    SJ.run_to_end(SJ.start_clean_posts(post_file_stream(spark, src, max_files_per_trigger=1), out, ck))
    got = spark.read.parquet(out).select(*CLEAN_COLUMNS)
    exp = clean_posts(read_posts(spark, src))
    assert got.count() == exp.count() == 6
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_running_aggregates_survive_restart(spark, scratch):
    src = os.path.join(scratch, "src")
    _stage(src, ["posts_oct_1_a.csv"])
    runs = {
        "daily": (SJ.start_daily_counts, SJ.daily_counts_result),
        "hourly": (SJ.start_hourly_hashtags, SJ.hourly_hashtags_result),
        "users": (SJ.start_user_activity, SJ.user_activity_result),
    }
    for name, (start, _) in runs.items():
        SJ.run_to_end(start(post_file_stream(spark, src), f"{scratch}/{name}", f"{scratch}/{name}-ck"))
    _stage(src, ["posts_oct_2_a.csv", "posts_oct_3_a.csv"])
    for name, (start, _) in runs.items():
        SJ.run_to_end(start(post_file_stream(spark, src, max_files_per_trigger=1), f"{scratch}/{name}", f"{scratch}/{name}-ck"))
    clean = clean_posts(read_posts(spark, src))
    daily = {r.date: r.total_tweets for r in SJ.daily_counts_result(spark, f"{scratch}/daily").collect()}
    assert daily == {r.date: r.total_tweets for r in M.daily_counts(clean).collect()}
    hourly = {(r.window_start, r.hashtag): r.occurrences for r in SJ.hourly_hashtags_result(spark, f"{scratch}/hourly").collect()}
    assert hourly == {
        (dt.datetime(2020, 10, 1, 10), "#Vote"): 2,
        (dt.datetime(2020, 9, 30, 23), "#Vote"): 1,
        (dt.datetime(2020, 9, 30, 23), "#vote"): 1,
    }
    trending = SJ.trending_hashtags_result(spark, f"{scratch}/hourly").filter(F.col("window_start") == dt.datetime(2020, 9, 30, 23))
    assert [(r.rank, r.hashtag) for r in trending.orderBy("rank").collect()] == [(1, "#Vote"), (2, "#vote")]
    users = {r.screen_name: (r.posts, r.originals, r.reposts, r.likes) for r in SJ.user_activity_result(spark, f"{scratch}/users").collect()}
    from postscope.operators.rankings import user_activity_summary

    batch = {r.screen_name: (r.posts, r.originals, r.reposts, r.likes) for r in user_activity_summary(clean).collect()}
    assert users == batch == {"ann": (3, 3, 0, 0), "bob": (2, 0, 2, 0), "cat": (1, 1, 0, 7)}


def test_sentiment_stream_matches_batch(spark, scratch, data_root):
    from postscope.operators import sentiment as N
    from postscope.plans.tables import word_table

    src = os.path.join(scratch, "src")
    _stage(src, list(FILES))
    lex, mods = word_table(spark, f"{data_root}/sf0.01", "lexicon"), word_table(spark, f"{data_root}/sf0.01", "modifiers")
    SJ.run_to_end(SJ.start_sentiment_hourly(post_file_stream(spark, src, max_files_per_trigger=1), lex, mods, f"{scratch}/s", f"{scratch}/s-ck"))
    got = {r.window_start: (r.posts, round(r.mean_sentiment, 6)) for r in SJ.sentiment_hourly_result(spark, f"{scratch}/s").collect()}
    clean = clean_posts(read_posts(spark, src))
    scored = N.score_sentiment(N.prepare_sentiment_text(clean), lex, mods).filter(F.col("tweet_id") != "6")
    exp = {}
    for r in scored.collect():
        hour = dt.datetime.strptime(r.created_at[:13], "%Y-%m-%d %H")
        exp.setdefault(hour, []).append(r.sentiment)
    assert got == {h: (len(v), round(sum(v) / len(v), 6)) for h, v in exp.items()}


def _landings(spark):
    t = dt.datetime(2020, 10, 2, 1, 0, 0)
    rows = [
        (1, "posts_oct_1_a.csv", t, 10, "aa"),
        (2, "posts_oct_2_a.csv", t + dt.timedelta(hours=1), 10, "bb"),
        (3, "notes_p00.txt", t + dt.timedelta(hours=2), 1, "cc"),
        (4, "posts_oct_p00.csv", t + dt.timedelta(hours=3), 1, "dd"),
        (5, "POSTS_OCT_9_P00.CSV.tmp", t + dt.timedelta(hours=3), 1, "ee"),
        (7, "posts_oct_1_a.csv", t + dt.timedelta(hours=30), 12, "ff"),
        (6, "posts_oct_3_a.csv", t + dt.timedelta(hours=4), 10, "gg"),
    ]
    return spark.createDataFrame(rows, "landing_id bigint, file_name string, landed_at timestamp, size_bytes bigint, checksum string")


def _raw_table(spark):
    rows = [{**r, "source_file": f} for f, rs in FILES.items() for r in rs]
    return raw_rows(spark, rows)


def test_landing_loads_resume_and_replace(spark, scratch):
    landings, raw = _landings(spark), _raw_table(spark)
    target = os.path.join(scratch, "clean")
    assert ingest_landings(spark, landings, raw, target, max_deliveries_per_batch=2, max_batches=1) == 1
    assert ingest_landings(spark, landings, raw, target, max_deliveries_per_batch=2, max_batches=1) == 1
    assert ingest_landings(spark, landings, raw, target, max_deliveries_per_batch=2) == 2
    assert ingest_landings(spark, landings, raw, target, max_deliveries_per_batch=2) == 0
    got = current_clean_table(spark, target)
    exp = clean_posts(raw, keep_source_file=True)
    assert got.drop("landing_id").exceptAll(exp).count() == 0 and exp.exceptAll(got.drop("landing_id")).count() == 0
    ids = {r.source_file: r.landing_id for r in got.select("source_file", "landing_id").distinct().collect()}
    assert ids == {"posts_oct_1_a.csv": 7, "posts_oct_2_a.csv": 2, "posts_oct_3_a.csv": 6}
    rejected = {r.landing_id: r.reason for r in rejected_deliveries(spark, target).collect()}
    assert set(rejected) == {3, 4, 5}
    one_shot = os.path.join(scratch, "once")
    ingest_landings(spark, landings, raw, one_shot)
    again = current_clean_table(spark, one_shot)
    assert again.exceptAll(got).count() == 0 and got.exceptAll(again).count() == 0


def test_current_posts_merge(spark, scratch):
    table = os.path.join(scratch, "current")
    old = [{"tweet_id": "1", "favorite_count": 5, "source_file": "posts_oct_3_a.csv"},
           {"tweet_id": "2", "favorite_count": 1, "source_file": "posts_oct_3_a.csv"}]
    new = [{"tweet_id": "1", "favorite_count": 9, "source_file": "posts_oct_5_a.csv"}]
    stale = [{"tweet_id": "2", "favorite_count": 50, "source_file": "posts_oct_1_a.csv"}]

    def rows(r):
        return with_capture_day(clean_posts(raw_rows(spark, r), keep_source_file=True))

    merge_current_posts(spark, table, rows(old))
    merge_current_posts(spark, table, rows(new))
    merge_current_posts(spark, table, rows(stale))
    first = merge_current_posts(spark, table, rows(old))
    got = {r.tweet_id: (r.favorite_count, r.captured_day) for r in first.collect()}
    assert got == {"1": (9, dt.date(2020, 10, 5)), "2": (1, dt.date(2020, 10, 3))}


def test_landing_loads_read_only_their_files(spark, scratch):
    from postscope.sources.landing import landed_file_reader

    folder = os.path.join(scratch, "landing")
    _stage(folder, list(FILES))
    landings, raw = _landings(spark), _raw_table(spark)
    by_path = os.path.join(scratch, "by_path")
    ingest_landings(spark, landings, landed_file_reader(spark, folder), by_path, max_deliveries_per_batch=3)
    by_table = os.path.join(scratch, "by_table")
    ingest_landings(spark, landings, raw, by_table, max_deliveries_per_batch=3)
    a, b = current_clean_table(spark, by_path), current_clean_table(spark, by_table)
    assert a.count() == b.count() == 6
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_current_posts_rewrite_only_touched_days(spark, scratch):
    from postscope.operators.current import day_folders

    table = os.path.join(scratch, "current_days")

    def rows(r):
        return with_capture_day(clean_posts(raw_rows(spark, r), keep_source_file=True))

    merge_current_posts(spark, table, rows([
        {"tweet_id": "1", "created_at": "2020-10-01 10:00:00", "source_file": "posts_oct_1_a.csv"},
        {"tweet_id": "2", "created_at": "2020-10-02 10:00:00", "source_file": "posts_oct_2_a.csv"},
        {"tweet_id": "3", "created_at": None, "source_file": "posts_oct_3_a.csv"},
    ]))
    def merges():
        return {day: int(folder.split("-")[1]) for day, folder in day_folders(spark, table).items()}

    assert merges() == {"2020-10-01": 0, "2020-10-02": 0, "2020-10-03": 0}
    # A later capture of 2, and a capture of 3 whose repaired time now falls on day 5.
    current = merge_current_posts(spark, table, rows([
        {"tweet_id": "2", "created_at": "2020-10-02 10:00:00", "favorite_count": 4, "source_file": "posts_oct_4_a.csv"},
        {"tweet_id": "3", "created_at": None, "favorite_count": 1, "source_file": "posts_oct_5_a.csv"},
    ]))
    assert merges() == {"2020-10-01": 0, "2020-10-02": 1, "2020-10-05": 1}  # nothing is left on day 3
    got = {r.tweet_id: (r.favorite_count, str(r.day), str(r.captured_day)) for r in current.collect()}
    assert got == {
        "1": (0, "2020-10-01", "2020-10-01"),
        "2": (4, "2020-10-02", "2020-10-04"),
        "3": (1, "2020-10-05", "2020-10-05"),
    }


def test_snapshots_keep_results(spark, scratch, data_root):
    from postscope.operators import sentiment as N
    from postscope.plans.tables import word_table

    src = os.path.join(scratch, "src")
    _stage(src, list(FILES))
    SJ.run_to_end(SJ.start_daily_counts(post_file_stream(spark, src, max_files_per_trigger=1), f"{scratch}/d", f"{scratch}/d-ck", compact_every=1))
    assert SJ.latest_snapshot(spark, f"{scratch}/d") == 2
    clean = clean_posts(read_posts(spark, src))
    daily = {r.date: r.total_tweets for r in SJ.daily_counts_result(spark, f"{scratch}/d").collect()}
    assert daily == {r.date: r.total_tweets for r in M.daily_counts(clean).collect()}
    lex, mods = word_table(spark, f"{data_root}/sf0.01", "lexicon"), word_table(spark, f"{data_root}/sf0.01", "modifiers")
    stream = post_file_stream(spark, src, max_files_per_trigger=1)
    SJ.run_to_end(SJ.start_sentiment_hourly(stream, lex, mods, f"{scratch}/s", f"{scratch}/s-ck", compact_every=1))
    assert SJ.latest_snapshot(spark, f"{scratch}/s") == 2
    total = SJ.sentiment_hourly_result(spark, f"{scratch}/s").agg(F.sum("posts")).first()[0]
    # Writing a snapshot again, as a replayed batch would, reads only older snapshots.
    SJ.write_snapshot(spark, f"{scratch}/d", 2, SJ.current_rows(spark, f"{scratch}/d", ["date"], upto=2))
    again = {r.date: r.total_tweets for r in SJ.daily_counts_result(spark, f"{scratch}/d").collect()}
    assert again == daily
    scored = N.score_sentiment(N.prepare_sentiment_text(clean), lex, mods).filter(F.col("tweet_id") != "6")
    assert total == scored.count()


def test_many_small_files_load_in_few_batches(spark, scratch):
    names = [f"posts_oct_{i % 31 + 1}_{i}.csv" for i in range(1_500)]
    raw = by_file(raw_rows(spark, [{"tweet_id": str(i), "source_file": name} for i, name in enumerate(names)]), f"{scratch}/files")
    assert len(raw.inputFiles()) < 50
    landings = spark.createDataFrame([(i, name, dt.datetime(2020, 11, 1)) for i, name in enumerate(names)], "landing_id long, file_name string, landed_at timestamp")
    assert ingest_landings(spark, landings, raw, scratch, max_deliveries_per_batch=deliveries_per_batch(landings)) == 10
    assert sorted((r.tweet_id, r.landing_id) for r in current_clean_table(spark, scratch).collect()) == sorted((str(i), i) for i in range(1_500))
