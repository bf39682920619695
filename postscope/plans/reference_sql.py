"""Reference SQL of the queries whose result SQL can state, gathered by query name.

Each statement runs in DuckDB over views named after the tables (posts, landings, lexicon,
lexicon_full, modifiers, stopwords) and returns the same rows the query returns. The statements live beside
the operators they describe; streams and sinks share the SQL of the batch result they equal.
"""

from __future__ import annotations

from postscope.operators import cleaning as C
from postscope.operators import hashtags as H
from postscope.operators import metrics as M
from postscope.operators import quality as Q
from postscope.operators import rankings as R
from postscope.operators import reposts as RP
from postscope.operators import search as S
from postscope.operators import sentiment as N
from postscope.operators import topics as TP
from postscope.operators import watching as W
from postscope.sources import landing as L
from postscope.streaming import jobs as SJ


def _metrics_sql() -> str:
    overview = M.OVERVIEW_SQL[len(C.CLEAN_CTE):]
    classes = N.SENTIMENT_DISTRIBUTION_SQL[len(N.SCORED_CTE):]
    return (
        N.SCORED_CTE
        + overview
        + " UNION ALL SELECT sentiment_class || '_comments_count', posts FROM ("
        + classes
        + ")"
    )


def _rankings_sql() -> str:
    parts = [
        ("top_languages", R.TOP_LANGUAGES_SQL, "lang", "posts"),
        ("top_posters", R.TOP_POSTERS_SQL, "screen_name", "posts"),
        ("top_reposters", R.TOP_REPOSTERS_SQL, "screen_name", "posts"),
        ("top_active_users", R.TOP_ACTIVE_USERS_SQL, "screen_name", "posts"),
        ("top_users_by_likes", R.TOP_USERS_BY_LIKES_SQL, "screen_name", "likes"),
        ("top_users_by_reposts", R.TOP_USERS_BY_REPOSTS_SQL, "screen_name", "reposts"),
        ("top_hashtags", H.TOP_HASHTAGS_SQL, "hashtag", "count"),
        ("top_mentions", H.TOP_MENTIONS_SQL, "mention", "count"),
    ]
    body = " UNION ALL ".join(
        f"SELECT '{name}' AS ranking, rank, {key} AS name, {measure}::BIGINT AS value FROM ({sql[len(C.CLEAN_CTE):]})"
        for name, sql, key, measure in parts
    )
    return C.CLEAN_CTE + body


WRITE_METRICS_SQL = _metrics_sql()
WRITE_RANKINGS_SQL = _rankings_sql()


def reference_sql() -> dict[str, str]:
    return {
        "ingest_raw_posts": "SELECT * FROM posts",
        "clean_posts": C.CLEAN_POSTS_SQL,
        "export_tables_csv": C.CLEAN_POSTS_SQL,
        "stream_clean_posts": C.CLEAN_POSTS_SQL,
        "cleaning_audit": Q.CLEANING_AUDIT_SQL,
        "ingest_quality_report": Q.INGEST_QUALITY_REPORT_SQL,
        "dedup_posts": Q.DEDUP_POSTS_SQL,
        "duplicate_posts_report": Q.DUPLICATE_POSTS_REPORT_SQL,
        "incremental_ingest": L.INCREMENTAL_INGEST_SQL,
        "count_posts": M.COUNT_POSTS_SQL,
        "count_users": M.COUNT_USERS_SQL,
        "count_hashtag_pieces": M.COUNT_HASHTAG_PIECES_SQL,
        "count_places": M.COUNT_PLACES_SQL,
        "count_on_day": M.COUNT_ON_DAY_SQL,
        "count_between": M.COUNT_BETWEEN_SQL,
        "daily_counts": M.DAILY_COUNTS_SQL,
        "stream_daily_counts": M.DAILY_COUNTS_SQL,
        "daily_calendar": M.DAILY_CALENDAR_SQL,
        "language_day_counts": M.LANGUAGE_DAY_COUNTS_SQL,
        "overview": M.OVERVIEW_SQL,
        "posts_on_day": S.POSTS_ON_DAY_SQL,
        "posts_between": S.POSTS_BETWEEN_SQL,
        "posts_by_user": S.POSTS_BY_USER_SQL,
        "posts_by_keyword": S.POSTS_BY_KEYWORD_SQL,
        "watch_keywords": W.WATCH_KEYWORDS_SQL,
        "posts_by_hashtag": S.POSTS_BY_HASHTAG_SQL,
        "posts_by_kind": S.POSTS_BY_KIND_SQL,
        "posts_in_language": S.POSTS_IN_LANGUAGE_SQL,
        "search_posts": S.SEARCH_POSTS_SQL,
        "top_languages": R.TOP_LANGUAGES_SQL,
        "top_posters": R.TOP_POSTERS_SQL,
        "top_reposters": R.TOP_REPOSTERS_SQL,
        "top_active_users": R.TOP_ACTIVE_USERS_SQL,
        "top_users_by_likes": R.TOP_USERS_BY_LIKES_SQL,
        "top_users_by_reposts": R.TOP_USERS_BY_REPOSTS_SQL,
        "top_places": R.TOP_PLACES_SQL,
        "top_posts_by_likes": R.TOP_POSTS_BY_LIKES_SQL,
        "top_posts_by_reposts": R.TOP_POSTS_BY_REPOSTS_SQL,
        "top_posts_by_engagement": R.TOP_POSTS_BY_ENGAGEMENT_SQL,
        "top_posts_per_day": R.TOP_POSTS_PER_DAY_SQL,
        "user_activity_summary": R.USER_ACTIVITY_SUMMARY_SQL,
        "top_reply_targets": R.TOP_REPLY_TARGETS_SQL,
        "place_daily_counts": M.PLACE_DAILY_COUNTS_SQL,
        "stream_user_activity": SJ.STREAM_USER_ACTIVITY_SQL,
        "extract_hashtags": H.EXTRACT_HASHTAGS_SQL,
        "extract_mentions": H.EXTRACT_MENTIONS_SQL,
        "top_hashtags": H.TOP_HASHTAGS_SQL,
        "top_mentions": H.TOP_MENTIONS_SQL,
        "hashtag_daily_trend": H.HASHTAG_DAILY_TREND_SQL,
        "hashtag_cooccurrence": H.HASHTAG_COOCCURRENCE_SQL,
        "hashtag_first_seen": H.HASHTAG_FIRST_SEEN_SQL,
        "hashtag_bursts": H.HASHTAG_BURSTS_SQL,
        "stream_hourly_hashtags": SJ.STREAM_HOURLY_HASHTAGS_SQL,
        "stream_trending_hashtags": SJ.STREAM_TRENDING_HASHTAGS_SQL,
        "prepare_sentiment_text": N.PREPARE_SENTIMENT_TEXT_SQL,
        "score_sentiment": N.SCORE_SENTIMENT_SQL,
        "most_positive": N.MOST_POSITIVE_SQL,
        "most_negative": N.MOST_NEGATIVE_SQL,
        "sentiment_distribution": N.SENTIMENT_DISTRIBUTION_SQL,
        "daily_sentiment": N.DAILY_SENTIMENT_SQL,
        "sentiment_by_language": N.SENTIMENT_BY_LANGUAGE_SQL,
        "hashtag_sentiment": N.HASHTAG_SENTIMENT_SQL,
        "write_metrics": WRITE_METRICS_SQL,
        "write_rankings": WRITE_RANKINGS_SQL,
        "report_view": R.REPORT_VIEW_SQL,
        "topic_corpus": TP.TOPIC_CORPUS_SQL,
        "daily_keywords": TP.DAILY_KEYWORDS_SQL,
        "repost_cascades": RP.REPOST_CASCADES_SQL,
        "vectorize_terms": TP.VECTORIZE_TERMS_SQL,
    }
