import os

from postscope.plans import jobs
from postscope.sources.landing import committed_deliveries, ingest_landings


def test_streams_read_one_file_and_part_files_alike(spark, data_root, scratch):
    spark.read.parquet(f"{data_root}/sf0.001/posts.parquet").repartition(3).write.parquet(f"{scratch}/posts.parquet")
    one, parts = (sorted(map(str, jobs.stream_daily_counts(spark, d).collect())) for d in (f"{data_root}/sf0.001", scratch))
    assert one == parts and one


def test_a_half_written_batch_is_loaded_again(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    landings, raw = spark.read.parquet(f"{tables}/landings.parquet"), spark.read.parquet(f"{tables}/posts.parquet")
    os.makedirs(f"{scratch}/deliveries/batch=0/_temporary")  # what a load leaves that was killed in its first log
    assert committed_deliveries(spark, scratch) is None
    assert ingest_landings(spark, landings, raw, scratch) == 1
    assert committed_deliveries(spark, scratch).count() == landings.count()
