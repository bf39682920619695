import os

from builders import raw_rows
from postscope.files import finished_folders, fingerprint, noted_facts, stored_folder, stored_table
from postscope.operators.cleaning import clean_posts
from postscope.operators.current import merge_current_posts, read_current, with_capture_day
from postscope.plans import jobs
from postscope.plans.tables import write_clean_table


def test_half_written_results_are_never_read(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/t/killed")  # complete data, but its job died before the mark
    assert stored_table(spark, f"{scratch}/t", lambda: spark.range(5)).count() == 5
    assert stored_table(spark, f"{scratch}/t", lambda: spark.range(9)).count() == 5
    folder = stored_folder(spark, f"{scratch}/t", lambda _: None)
    assert noted_facts(spark, folder) == {} and finished_folders(spark, f"{scratch}/t/*", "_FINISHED") == [folder]


def test_fingerprints_follow_the_files(spark, scratch):
    spark.range(3).repartition(2).write.parquet(f"{scratch}/t")
    before = fingerprint(spark, f"{scratch}/t")
    assert before == fingerprint(spark, f"{scratch}/t") != fingerprint(spark, f"{scratch}/t", extra="x")
    spark.range(1).write.mode("append").parquet(f"{scratch}/t")
    assert fingerprint(spark, f"{scratch}/t") != before


def test_a_killed_merge_shows_nothing(spark, scratch):
    def rows(*posts):
        return with_capture_day(clean_posts(raw_rows(spark, list(posts)), keep_source_file=True))

    one = {"tweet_id": "1", "created_at": "2020-10-01 10:00:00", "source_file": "posts_oct_1_a.csv"}
    merge_current_posts(spark, scratch, rows(one))
    # What a merge leaves that died after its rows, or while it wrote its list of days.
    moved = {**one, "created_at": "2020-10-02 10:00:00", "source_file": "posts_oct_2_a.csv"}
    rows(moved).selectExpr("*", "day as _day").write.partitionBy("_day").parquet(f"{scratch}/merge-1-killed")
    os.makedirs(f"{scratch}/versions/v=00000001-killed/_temporary")
    assert [str(r.day) for r in read_current(spark, scratch).collect()] == ["2020-10-01"]
    assert [str(r.day) for r in merge_current_posts(spark, scratch, rows(moved)).collect()] == ["2020-10-02"]
    assert merge_current_posts(spark, scratch, rows(moved).limit(0)).count() == 1


def test_clean_days_have_few_files(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/sf0.001/posts.parquet").repartition(12)
    write_clean_table(raw, f"{scratch}/clean")
    days = [d for d in os.listdir(f"{scratch}/clean") if d.startswith("day=")]
    assert days and all(len([f for f in os.listdir(f"{scratch}/clean/{d}") if f.endswith(".parquet")]) == 1 for d in days)


def test_a_stream_without_files_has_an_empty_result(spark, scratch):
    os.makedirs(f"{scratch}/in/posts.parquet")
    assert jobs.stream_daily_counts(spark, f"{scratch}/in").collect() == []
    assert jobs.stream_user_activity(spark, f"{scratch}/in").columns == ["screen_name", "posts", "originals", "reposts", "likes"]
