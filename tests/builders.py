"""Small raw-post tables built by the tests. All values are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postscope.schema import RAW_COLUMNS, RAW_SCHEMA

RAW_WITH_FILE = T.StructType(RAW_SCHEMA.fields + [T.StructField("source_file", T.StringType())])

DEFAULTS = {
    "tweet_id": "1",
    "created_at": "2020-10-05 10:00:00",
    "user_id_str": "100",
    "text": "hello world",
    "hashtags": "NA",
    "retweet_count": 0,
    "favorite_count": 0,
    "in_reply_to_screen_name": "NA",
    "source": "<a>app</a>",
    "retweeted": False,
    "lang": "en",
    "location": "NA",
    "place_name": "NA",
    "place_lat": "NA",
    "place_lon": "NA",
    "screen_name": "ann",
    "source_file": "posts_oct_5_p00.csv",
}


def raw_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    full = [tuple({**DEFAULTS, **r}[c] for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(full, RAW_WITH_FILE)
