"""Declared schemas of raw and clean posts."""

from pyspark.sql import types as T

# The 16 fields of a daily export file, in file order.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("tweet_id", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("user_id_str", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("hashtags", T.StringType()),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("favorite_count", T.IntegerType()),
        T.StructField("in_reply_to_screen_name", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("retweeted", T.BooleanType()),
        T.StructField("lang", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("place_name", T.StringType()),
        T.StructField("place_lat", T.StringType()),
        T.StructField("place_lon", T.StringType()),
        T.StructField("screen_name", T.StringType()),
    ]
)

RAW_FIELDS = [f.name for f in RAW_SCHEMA.fields]

# Raw posts as the reader returns them: the 16 fields plus the name of the file.
RAW_COLUMNS = RAW_FIELDS + ["source_file"]

GEO_COLUMNS = ["location", "place_lat", "place_lon"]

# The 13 columns cleaning keeps, plus the derived day.
CLEAN_FIELDS = [c for c in RAW_FIELDS if c not in GEO_COLUMNS]
CLEAN_COLUMNS = CLEAN_FIELDS + ["day"]

CLEAN_SCHEMA = T.StructType(
    [f for f in RAW_SCHEMA.fields if f.name in CLEAN_FIELDS] + [T.StructField("day", T.DateType())]
)

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DEFAULT_MONTH = "2020-10"
