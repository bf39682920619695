"""Filters and searches over clean posts. Each returns whole rows, unsorted and unlimited.

Day filters compare the day column, so on the stored clean table they prune partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postscope.functions.timestamps import day_of
from postscope.operators.cleaning import CLEAN_CTE


def _day(df: DataFrame) -> Column:
    return F.col("day") if "day" in df.columns else day_of(F.col("created_at"))


def _date(d: str | dt.date) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def posts_on_day(df: DataFrame, day: str | dt.date = "2020-10-15") -> DataFrame:
    return df.filter(_day(df) == _date(day))


def posts_between(df: DataFrame, start: str | dt.date = "2020-10-10", end: str | dt.date = "2020-10-20") -> DataFrame:
    """Posts with start <= day <= end; a reversed range is empty."""
    return df.filter(_day(df).between(_date(start), _date(end)))


def handle_condition(handle: str) -> Column:
    """Exact, case-sensitive match after removing every leading '@' of the argument."""
    return F.col("screen_name") == F.lit(handle.lstrip("@"))


def keyword_condition(keyword: str) -> Column:
    """Case-sensitive literal substring of the text."""
    return F.col("text").contains(F.lit(keyword))


def hashtag_condition(tag: str, exact: bool = False) -> Column:
    """Case-insensitive substring of the raw hashtags text, after removing '#' from the argument.

    With exact=True the tag must equal one cleaned tag of the post, ignoring case.
    """
    needle = tag.replace("#", "").lower()
    if exact:
        from postscope.functions.text import hashtag_tags

        return F.coalesce(
            F.array_contains(hashtag_tags(F.col("hashtags"), fold_case=True), F.lit("#" + needle)),
            F.lit(False),
        )
    return F.coalesce(F.lower(F.col("hashtags")).contains(F.lit(needle)), F.lit(False))


def posts_by_user(df: DataFrame, handle: str = "@ballotwirebot") -> DataFrame:
    return df.filter(handle_condition(handle))


def posts_by_keyword(df: DataFrame, keyword: str = "vote") -> DataFrame:
    return df.filter(keyword_condition(keyword))


def posts_by_hashtag(df: DataFrame, tag: str = "#Vote", exact: bool = False) -> DataFrame:
    return df.filter(hashtag_condition(tag, exact))


def originals(df: DataFrame) -> DataFrame:
    """Rows whose repaired flag is false; a null flag is neither original nor repost."""
    return df.filter(F.col("retweeted") == F.lit(False))


def reposts(df: DataFrame) -> DataFrame:
    return df.filter(F.col("retweeted") == F.lit(True))


def posts_by_kind(df: DataFrame, kind: str = "original") -> DataFrame:
    if kind == "original":
        return originals(df)
    if kind == "repost":
        return reposts(df)
    raise ValueError(f"kind must be 'original' or 'repost', not {kind!r}")


def posts_in_language(df: DataFrame, lang: str = "en") -> DataFrame:
    return df.filter(F.col("lang") == F.lit(lang))


def search_posts(
    df: DataFrame,
    handle: str | None = None,
    keyword: str | None = "vote",
    tag: str | None = "#Vote",
    start: str | dt.date | None = "2020-10-05",
    end: str | dt.date | None = "2020-10-25",
) -> DataFrame:
    """Posts meeting every given condition; an omitted (None) parameter imposes nothing."""
    cond = F.lit(True)
    if handle is not None:
        cond = cond & handle_condition(handle)
    if keyword is not None:
        cond = cond & F.coalesce(keyword_condition(keyword), F.lit(False))
    if tag is not None:
        cond = cond & hashtag_condition(tag)
    if start is not None:
        cond = cond & (_day(df) >= _date(start))
    if end is not None:
        cond = cond & (_day(df) <= _date(end))
    return df.filter(cond)


# Reference SQL for DuckDB: the filters with their default parameters.

POSTS_ON_DAY_SQL = CLEAN_CTE + "SELECT * FROM clean WHERE day = DATE '2020-10-15'"
POSTS_BETWEEN_SQL = CLEAN_CTE + "SELECT * FROM clean WHERE day BETWEEN DATE '2020-10-10' AND DATE '2020-10-20'"
POSTS_BY_USER_SQL = CLEAN_CTE + "SELECT * FROM clean WHERE screen_name = 'ballotwirebot'"
POSTS_BY_KEYWORD_SQL = CLEAN_CTE + "SELECT * FROM clean WHERE contains(text, 'vote')"
POSTS_BY_HASHTAG_SQL = CLEAN_CTE + "SELECT * FROM clean WHERE contains(lower(hashtags), 'vote')"
POSTS_BY_KIND_SQL = CLEAN_CTE + "SELECT * FROM clean WHERE retweeted = false"
POSTS_IN_LANGUAGE_SQL = CLEAN_CTE + "SELECT * FROM clean WHERE lang = 'en'"
SEARCH_POSTS_SQL = CLEAN_CTE + (
    "SELECT * FROM clean WHERE contains(text, 'vote') AND contains(lower(hashtags), 'vote')"
    " AND day BETWEEN DATE '2020-10-05' AND DATE '2020-10-25'"
)
