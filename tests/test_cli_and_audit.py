from pyspark.sql import functions as F

from postscope.__main__ import main
from postscope.plans import jobs
from postscope.plans.tables import clean_audit


def test_cli_lists_and_runs_queries(spark, data_root, capsys, scratch):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "top_hashtags" in listed and "study_report" in listed
    assert main(["query", "count_posts", "--tables", f"{data_root}/sf0.001", "--out", f"{scratch}/n"]) == 0
    assert spark.read.parquet(f"{scratch}/n").first().posts == jobs.count_posts(spark, f"{data_root}/sf0.001").first().posts


def test_stored_counts_match_the_audit(spark, data_root):
    tables = f"{data_root}/odd"
    stored = clean_audit(spark, tables)
    per_file = jobs.cleaning_audit(spark, tables).agg(F.sum("rows_read"), F.sum("rows_kept")).first()
    assert (stored["rows_read"], stored["rows_kept"]) == (per_file[0], per_file[1])
    assert stored["rows_kept"] == jobs.count_posts(spark, tables).first().posts
