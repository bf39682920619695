from builders import raw_rows
from postscope.operators import quality as Q


def test_versions_keep_swapped_nulls_apart(spark):
    raw = raw_rows(
        spark,
        [
            {"tweet_id": "1", "location": "x", "place_lat": None},
            {"tweet_id": "1", "location": None, "place_lat": "x"},
            {"tweet_id": "1", "location": None, "place_lat": "x"},
            {"tweet_id": "2"},
        ],
    )
    got = [(r.tweet_id, r.copies, r.versions, r.files) for r in Q.duplicate_posts_report(raw).collect()]
    assert got == [("1", 3, 2, 1)]
    assert Q.dedup_posts(raw).count() == 3


def test_quality_counts_stay_within_rows(spark, data_root):
    from pyspark.sql import functions as F

    from postscope.plans import jobs

    report = jobs.ingest_quality_report(spark, f"{data_root}/odd")
    cols = [c for c in report.columns if c not in ("source_file", "rows")]
    assert report.filter(F.greatest(*[F.col(c) for c in cols]) > F.col("rows")).count() == 0
