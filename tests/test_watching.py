import datetime as dt

from builders import raw_rows
from postscope.operators.watching import watch_keywords


def test_counts_each_text_once_and_overlapping_keywords(spark):
    texts = ["she sells shells", "hers: SHE", "été\nhe he", None, ""]
    posts = raw_rows(spark, [{"text": t} for t in texts]).selectExpr("text", "date'2020-10-05' as day")
    words = ["she", "he", "hers", "SHE", "é", "\n", "e s", "nowhere", "he", "", None]
    keywords = spark.createDataFrame([(w,) for w in words], "keyword string")
    expected = {(w, dt.date(2020, 10, 5), n) for w in {w for w in words if w} if (n := sum(w in (t or "") for t in texts))}
    for at_once in (100, 2):  # all in one pass, and in several
        assert {tuple(r) for r in watch_keywords(posts, keywords, at_once).collect()} == expected
    assert watch_keywords(posts, keywords.limit(0)).collect() == []
