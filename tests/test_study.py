import os

from builders import DEFAULTS
from csvfiles import write_export
from postscope.__main__ import main
from postscope.plans import jobs, study
from postscope.schema import RAW_FIELDS


def test_study_of_exports_equals_the_queries(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    posts = spark.read.parquet(f"{tables}/posts.parquet").where("text is not null and retweeted is not null and created_at is not null and user_id_str is not null and place_name is not null")
    by_file = {}
    for r in posts.collect():
        by_file.setdefault(r.source_file, []).append({**DEFAULTS, **{c: r[c] for c in RAW_FIELDS}})
    for name, rows in by_file.items():
        write_export(f"{scratch}/exports", name, rows)
    with open(f"{scratch}/exports/notes.txt", "w") as f:
        f.write("not an export")
    posts.write.parquet(f"{scratch}/tables/posts.parquet")
    for name in ("lexicon", "modifiers", "stopwords"):
        os.symlink(f"{tables}/{name}.parquet", f"{scratch}/tables/{name}.parquet")

    lines = {(r.result, r["rank"]): (r.name, r.value) for r in study.study_from_exports(spark, f"{scratch}/exports", tables, f"{scratch}/out").collect()}
    assert len({result for result, _ in lines}) == 24
    want = {(r.result, r["rank"]): (r.name, r.value) for r in study.study_lines(spark, f"{scratch}/tables").collect()}
    open_ones = {"neutral_examples", "top_topics", "top_topic_examples"}
    assert {k: v for k, v in lines.items() if k[0] not in open_ones} == {k: v for k, v in want.items() if k[0] not in open_ones}
    assert lines["total_tweets", 1] == (None, jobs.count_posts(spark, f"{scratch}/tables").first().posts)

    assert main(["report", "--exports", f"{scratch}/exports", "--tables", tables, "--out", f"{scratch}/again"]) == 0


def test_example_views_carry_the_authors(spark, data_root):
    tables = f"{data_root}/sf0.001"
    rows = jobs.example_post_views(spark, tables).collect()
    assert {r.view for r in rows} == {"neutral_examples", "top_topic_examples"} and len(rows) == 20
    neutral = {(r.text, r.screen_name) for r in jobs.score_sentiment(spark, tables).collect()}
    assert all((r.text, r.screen_name) in neutral and abs(r.measure) < 0.1 for r in rows if r.view == "neutral_examples")
    assert len({r.measure for r in rows if r.view == "top_topic_examples"}) == 1


def test_topic_count_is_chosen_on_unseen_posts(spark, data_root, scratch):
    from postscope.plans.topic_study import choose_topic_count

    rows = choose_topic_count(spark, f"{data_root}/sf0.001", f"{scratch}/chosen", (2, 5)).collect()
    best = min(rows, key=lambda r: (r.log_perplexity, r.k))
    assert [r.k for r in rows if r.chosen] == [best.k]
    assert all(r.log_perplexity >= 0 and 1 / r.k <= r.largest_share <= 1 for r in rows)
    assert spark.read.parquet(f"{scratch}/chosen/vocabulary").count() > 0 and os.path.isdir(f"{scratch}/chosen/model")
