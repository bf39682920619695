"""One job per named query: each reads the tables in tables_dir and returns a DataFrame.

Jobs over clean posts read the stored clean table (written once per input), so the raw export
table is cleaned once and every later query prunes partitions and columns from Parquet.
"""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import DataFrame, SparkSession

from postscope.files import is_folder
from postscope.operators import approx as A
from postscope.operators import circles as CI
from postscope.operators import day_ranges as D
from postscope.operators import full_sentiment as FS
from postscope.operators import graph as G
from postscope.operators import hashtags as H
from postscope.operators import leanings as LN
from postscope.operators import metrics as M
from postscope.operators import phases as PH
from postscope.operators import phrases as PR
from postscope.operators import quality as Q
from postscope.operators import rankings as R
from postscope.operators import reposts as RP
from postscope.operators import search as S
from postscope.operators import sentiment as N
from postscope.operators import tag_sets as TG
from postscope.operators import topics as TP
from postscope.operators import valences as V
from postscope.operators import watching as W
from postscope.operators.current import merge_current_posts, with_capture_day
from postscope.operators.report import example_view
from postscope.operators.report import report_view as view_of_ranked
from postscope.operators.sharing import replace_identities
from postscope.plans import study as ST
from postscope.plans import topic_study as TS
from postscope.plans.tables import raw_posts, stored_clean_posts, word_table
from postscope.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from postscope.sources import landing as L
from postscope.sources import sinks as SK
from postscope.streaming import jobs as SJ
from postscope.streaming.sources import post_file_stream
from postscope.workspace import fresh_dir

LOG = logging.getLogger("postscope.jobs")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_clean_posts(spark, tables_dir)


# Cleaning and audits -------------------------------------------------------------------------


def clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir)


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.cleaning_audit(raw_posts(spark, tables_dir))


def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.ingest_quality_report(raw_posts(spark, tables_dir))


def dedup_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.dedup_posts(raw_posts(spark, tables_dir))


def duplicate_posts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_posts_report(raw_posts(spark, tables_dir))


# Counts and series ---------------------------------------------------------------------------


def count_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.count_posts(_clean(spark, tables_dir))


def count_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.count_users(_clean(spark, tables_dir))


def count_hashtag_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.count_hashtag_pieces(_clean(spark, tables_dir))


def count_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.count_places(_clean(spark, tables_dir))


def count_on_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.count_on_day(_clean(spark, tables_dir))


def count_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.count_between(_clean(spark, tables_dir))


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.daily_counts(_clean(spark, tables_dir))


def daily_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.daily_calendar(spark, _clean(spark, tables_dir))


def language_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.language_day_counts(_clean(spark, tables_dir))


def overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.overview(_clean(spark, tables_dir))


def range_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every headline number and ranking for every range of days of the month."""
    return D.range_dashboard(ST.daily_summaries(spark, tables_dir))


# Searches ------------------------------------------------------------------------------------


def posts_on_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.posts_on_day(_clean(spark, tables_dir))


def posts_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.posts_between(_clean(spark, tables_dir))


def posts_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.posts_by_user(_clean(spark, tables_dir))


def posts_by_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.posts_by_keyword(_clean(spark, tables_dir))


def watch_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts of each day that contain each watched keyword; every entry of the full lexicon is watched."""
    watched = word_table(spark, tables_dir, "lexicon_full").withColumnRenamed("entry", "keyword")
    return W.watch_keywords(_clean(spark, tables_dir), watched)


def posts_by_hashtag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.posts_by_hashtag(_clean(spark, tables_dir))


def posts_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.posts_by_kind(_clean(spark, tables_dir))


def posts_in_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.posts_in_language(_clean(spark, tables_dir))


def search_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.search_posts(_clean(spark, tables_dir))


# Rankings ------------------------------------------------------------------------------------


def top_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_languages(_clean(spark, tables_dir))


def top_posters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_posters(_clean(spark, tables_dir))


def top_reposters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_reposters(_clean(spark, tables_dir))


def top_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_active_users(_clean(spark, tables_dir))


def top_posts_by_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_posts_by_likes(_clean(spark, tables_dir))


def top_posts_by_reposts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_posts_by_reposts(_clean(spark, tables_dir))


def top_posts_by_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_posts_by_engagement(_clean(spark, tables_dir))


def top_users_by_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_users_by_likes(_clean(spark, tables_dir))


def top_users_by_reposts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_users_by_reposts(_clean(spark, tables_dir))


def top_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_places(_clean(spark, tables_dir))


def top_posts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_posts_per_day(_clean(spark, tables_dir))


def top_reply_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_reply_targets(_clean(spark, tables_dir))


def place_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.place_daily_counts(_clean(spark, tables_dir))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.user_activity_summary(_clean(spark, tables_dir))


# Hashtags and mentions -----------------------------------------------------------------------


def extract_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.extract_hashtags(_clean(spark, tables_dir))


def extract_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.extract_mentions(_clean(spark, tables_dir))


def top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.top_hashtags(_clean(spark, tables_dir))


def top_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.top_mentions(_clean(spark, tables_dir))


def hashtag_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete sets of hashtags that at least ten posts use together."""
    return TG.hashtag_sets(_clean(spark, tables_dir))


def attention_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month's phases of steady attention, for all posts and for each hashtag."""
    return PH.attention_phases(_clean(spark, tables_dir))


def hashtag_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.hashtag_daily_trend(_clean(spark, tables_dir))


def hashtag_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.hashtag_first_seen(stored_clean_posts(spark, tables_dir, known_times=True))


def hashtag_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.hashtag_bursts(stored_clean_posts(spark, tables_dir, known_times=True))


def hashtag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.hashtag_cooccurrence(_clean(spark, tables_dir))


# Sentiment -----------------------------------------------------------------------------------


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored originals, stored once per input and shared by every sentiment query."""
    return ST.stored_scores(spark, tables_dir)


def prepare_sentiment_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.prepare_sentiment_text(_clean(spark, tables_dir))


def score_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the normalised originals directly, without the stored copy."""
    prepared = N.prepare_sentiment_text(_clean(spark, tables_dir))
    return N.score_sentiment(prepared, word_table(spark, tables_dir, "lexicon"), word_table(spark, tables_dir, "modifiers"))


def learned_valences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentiment of words outside the lexicon; logs how well hidden lexicon words are found."""
    lexicon = word_table(spark, tables_dir, "lexicon")
    words, links = V.word_links(prepare_sentiment_text(spark, tables_dir), word_table(spark, tables_dir, "modifiers"))
    LOG.info("%d of %d hidden lexicon words get the right sign", *V.hidden_word_signs(links, lexicon))
    return V.learned_valences(words, links, lexicon)


def most_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.most_positive(_scored(spark, tables_dir))


def most_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.most_negative(_scored(spark, tables_dir))


def neutral_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.neutral_examples(_scored(spark, tables_dir))


def sentiment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.sentiment_distribution(_scored(spark, tables_dir))


def daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.daily_sentiment(_scored(spark, tables_dir))


def sentiment_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.sentiment_by_language(_scored(spark, tables_dir))


def hashtag_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.hashtag_sentiment(_scored(spark, tables_dir))


# Topics --------------------------------------------------------------------------------------


def _study(spark: SparkSession, tables_dir: str):
    return TS.topic_study(spark, tables_dir)


def topic_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TS.stored_corpus(spark, tables_dir).select(*TP.CORPUS_COLUMNS)


def sample_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TS.stored_sample(spark, tables_dir).select(*TP.CORPUS_COLUMNS)


def vectorize_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.vectorize_terms(TS.stored_corpus(spark, tables_dir))


def fit_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).term_weights()


def describe_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).described()


def infer_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).inferred_corpus().select("tweet_id", "day", "topic_distribution", "main_topic")


def top_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    study = _study(spark, tables_dir)
    return TP.top_topics(study.inferred_sample(), study.described())


def top_topic_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    study = _study(spark, tables_dir)
    return TP.top_topic_examples(study.inferred_sample())


def choose_topic_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TS.choose_topic_count(spark, tables_dir, fresh_dir(spark, "topic_count"))


def example_post_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The neutral posts and the main topic's examples for display, each with its author's handle."""
    study = _study(spark, tables_dir)
    examples = TP.top_topic_examples(study.inferred_sample(), also=("screen_name",))
    return example_view(N.neutral_examples(_scored(spark, tables_dir)), "neutral_examples").union(example_view(examples, "top_topic_examples"))


def daily_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.daily_keywords(TS.stored_corpus(spark, tables_dir))


def topic_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed phrases of the topic corpus; the corpus with phrases as single tokens is saved for topic fits."""
    path = fresh_dir(spark, "phrase-corpus")
    PR.join_phrases(topic_corpus(spark, tables_dir)).write.parquet(path)
    LOG.info("corpus with phrases: %s", path)
    return PR.phrase_counts(spark.read.parquet(path))


def topic_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.topic_daily_trend(_study(spark, tables_dir).inferred_corpus())


def topic_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.topic_sentiment(_study(spark, tables_dir).inferred_corpus())


# Approximate and graph queries ---------------------------------------------------------------


def approx_count_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_count_users(_clean(spark, tables_dir))


def approx_count_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_count_hashtags(_clean(spark, tables_dir))


def approx_daily_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_daily_distinct_users(_clean(spark, tables_dir))


def approx_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_top_hashtags(_clean(spark, tables_dir))


def approx_engagement_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_engagement_quantiles(_clean(spark, tables_dir))


def mention_influence_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.mention_influence_rank(_clean(spark, tables_dir))


def mention_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.mention_communities(_clean(spark, tables_dir))


def mention_circles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circles of handles that mention each other more than outsiders."""
    return CI.mention_circles(_clean(spark, tables_dir))


def account_leanings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's place between two camps; logs how many reposts cross the middle."""
    clean = _clean(spark, tables_dir)
    links = LN.repost_links(clean).checkpoint()
    placed = LN.account_leanings(clean, links).checkpoint()
    LOG.info("share of reposts between the camps: %s", LN.share_across(links, placed))
    return placed


def _linked_reposts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean posts with known times, and their reposts with the original of each, written once."""
    clean = stored_clean_posts(spark, tables_dir, known_times=True)
    path = fresh_dir(spark, "reposts")
    RP.link_reposts(clean).write.parquet(path)
    return clean, spark.read.parquet(path)


def repost_cascades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each original spread; logs how many reposts have no original in the data."""
    clean, linked = _linked_reposts(spark, tables_dir)
    LOG.info("%d reposts have no original in the data", RP.count_orphans(linked))
    return RP.repost_cascades(clean, linked)


def coordinated_reposters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.coordinated_reposters(_linked_reposts(spark, tables_dir)[1])


# Streams -------------------------------------------------------------------------------------


def _run_stream(spark: SparkSession, tables_dir: str, name: str, start, result):
    """Run a streaming job over the posts table of tables_dir to its end and return its result.

    Each call is a fresh run with its own checkpoint below the shared folder.
    """
    run = fresh_dir(spark, name)
    posts = f"{tables_dir}/posts.parquet"
    if is_folder(spark, posts):  # a table of part files
        raw = post_file_stream(spark, posts, fmt="parquet")
    else:
        raw = post_file_stream(spark, tables_dir, fmt="parquet", glob="posts.parquet")
    SJ.run_to_end(start(raw, f"{run}/table", f"{run}/checkpoint"))
    return result(spark, f"{run}/table")


def stream_clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_stream(
        spark, tables_dir, "stream_clean_posts", SJ.start_clean_posts,
        lambda s, p: s.read.schema(CLEAN_SCHEMA).parquet(p).select(*CLEAN_COLUMNS),
    )


def stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_stream(spark, tables_dir, "stream_daily_counts", SJ.start_daily_counts, SJ.daily_counts_result)


def stream_hourly_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_stream(spark, tables_dir, "stream_hourly_hashtags", SJ.start_hourly_hashtags, SJ.hourly_hashtags_result)


def stream_trending_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_stream(spark, tables_dir, "stream_trending_hashtags", SJ.start_hourly_hashtags, SJ.trending_hashtags_result)


def stream_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_stream(spark, tables_dir, "stream_user_activity", SJ.start_user_activity, SJ.user_activity_result)


def stream_sentiment_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    lexicon = word_table(spark, tables_dir, "lexicon")
    modifiers = word_table(spark, tables_dir, "modifiers")
    return _run_stream(
        spark, tables_dir, "stream_sentiment_hourly",
        lambda raw, out, ck: SJ.start_sentiment_hourly(raw, lexicon, modifiers, out, ck),
        SJ.sentiment_hourly_result,
    )


# Loading, merging and sinks ------------------------------------------------------------------


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every delivery of the landing log, in a few batches of at least 100 deliveries, into a fresh table.

    The posts are first laid out by file, in one pass, so that each batch reads little but its own files.
    """
    target = fresh_dir(spark, "incremental_ingest")
    landings = word_table(spark, tables_dir, "landings")
    posts = L.by_file(raw_posts(spark, tables_dir), f"{target}/files")
    L.ingest_landings(spark, landings, posts, target, max_deliveries_per_batch=L.deliveries_per_batch(landings))
    return L.current_clean_table(spark, target)


def upsert_current_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all clean posts into a fresh current-posts table."""
    updates = with_capture_day(stored_clean_posts(spark, tables_dir, with_source_file=True))
    return merge_current_posts(spark, fresh_dir(spark, "current_posts"), updates)


def export_tables_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean posts as CSV into a fresh folder and read them back."""
    folder = fresh_dir(spark, "export_tables_csv")
    SK.write_table_csv(_clean(spark, tables_dir), folder)
    return SK.read_table_csv(spark, folder, CLEAN_SCHEMA)


def share_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a copy of clean posts without real handles and ids, one CSV file per day, and read it back.

    The secret behind the pseudonyms is drawn for this copy and stored nowhere.
    """
    folder = fresh_dir(spark, "share_posts")
    SK.write_daily_csv(replace_identities(_clean(spark, tables_dir), secrets.token_hex(32)), folder)
    return SK.read_daily_csv(spark, folder, CLEAN_SCHEMA)


def headline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven headline numbers: the overview totals and the three sentiment class counts."""
    return M.overview(_clean(spark, tables_dir)).unionByName(ST.sentiment_metrics(_scored(spark, tables_dir)))


def write_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SK.write_metrics(spark, headline_metrics(spark, tables_dir), fresh_dir(spark, "write_metrics"))


def study_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight rankings of the study as (ranking, rank, name, value) rows."""
    clean = _clean(spark, tables_dir)
    parts = [
        SK.ranking_rows("top_languages", R.top_languages(clean), "lang", "posts"),
        R.user_rankings(clean),
        SK.ranking_rows("top_hashtags", H.top_hashtags(clean), "hashtag", "count"),
        SK.ranking_rows("top_mentions", H.top_mentions(clean), "mention", "count"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SK.write_rankings(spark, study_rankings(spark, tables_dir), fresh_dir(spark, "write_rankings"))


def report_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return view_of_ranked(R.top_posts_by_likes(_clean(spark, tables_dir)), "top_posts_by_likes")


# Reports -------------------------------------------------------------------------------------


def study_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.study_report(spark, tables_dir, fresh_dir(spark, "study_report"))


def sentiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.sentiment_report(spark, tables_dir, fresh_dir(spark, "sentiment_report"))


def topic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.topic_report(spark, tables_dir, fresh_dir(spark, "topic_report"))


def full_rule_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Originals scored with every rule of the published method over the full lexicon, case kept."""
    prepared = FS.prepare_full_text(_clean(spark, tables_dir))
    return FS.full_rule_sentiment(prepared, word_table(spark, tables_dir, "lexicon_full"), word_table(spark, tables_dir, "modifiers"))
