"""Posts to share: handles and ids are replaced, and every count by author or mention stays the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MENTION = "@([A-Za-z0-9_]+)"


def _replaced(value: Column, kind: str, secret: str) -> Column:
    """32 hexadecimal digits that depend on the value, its kind and the secret; null stays null."""
    return F.substring(F.sha2(F.concat(F.lit(f"{secret}:{kind}:"), value).cast("binary"), 256), 1, 32)


def replace_identities(df: DataFrame, secret: str) -> DataFrame:
    """Clean posts with pseudonyms for handles, also where a text mentions them, and for both ids.

    Equal values have equal pseudonyms, so copies made with one secret can be joined. A handle has the
    same one as author, as reply target and after an '@'; case counts. Replies to nobody ('NA') and
    nulls stay. Without the secret, nobody can test which pseudonym a handle has. It is part of the
    query's plan, so keep event logs and explained plans from readers of the copy.
    """
    if len(secret) < 16:
        raise ValueError("the secret must have at least 16 characters")
    handle = lambda value: _replaced(value, "handle", secret)
    pieces = F.arrays_zip(F.split("text", MENTION, -1).alias("gap"), F.regexp_extract_all("text", F.lit(MENTION), F.lit(1)).alias("name"))
    text = F.transform(pieces, lambda piece: F.concat(piece["gap"], F.coalesce(F.concat(F.lit("@"), handle(piece["name"])), F.lit(""))))
    target = F.col("in_reply_to_screen_name")
    return df.withColumns({
        "tweet_id": _replaced(F.col("tweet_id"), "post", secret),
        "user_id_str": _replaced(F.col("user_id_str"), "user", secret),
        "screen_name": handle(F.col("screen_name")),
        "in_reply_to_screen_name": F.when(target == "NA", target).otherwise(handle(target)),
        "text": F.array_join(text, ""),
    })
