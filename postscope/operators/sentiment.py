"""Lexicon-and-rules compound sentiment of posts, computed as a Spark job.

Scoring follows the published rule-based method for social-media text (Hutto and Gilbert,
ICWSM 2014) over a lexicon table and a modifiers table the caller supplies:

1. Tokens: split at white space, strip non-letter, non-digit characters from both ends unless
   fewer than two would remain, drop tokens shorter than two characters.
2. Every token found in the lexicon has its valence v. Its three preceding tokens, nearest first
   at scale 1, 0.95 and 0.9, adjust it: a booster adds 0.293 x scale toward the sign of v, a
   dampener subtracts that, a negator multiplies the value by -0.74.
3. Values before the first contrast token weigh 0.5, those after it 1.5.
4. The sum s moves away from 0 by 0.292 per '!' (at most four) and by 0.18 per '?' for two or
   three of them, or 0.96 for more; then the score is round(s / sqrt(s*s + 15), 4).

The plan: each post is scored in its own row. The word tables are dictionaries, which every task
gets as a constant, so posts are never shuffled, however often a text repeats. Sums are exact
decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postscope.functions.text import hashtag_tags, strip_mentions_and_links
from postscope.functions.words import word_lookup
from postscope.operators.cleaning import CLEAN_CTE
from postscope.operators.ranking import top_k
from postscope.operators.search import originals

# Rule constants of the published method.
BOOSTER_INCREMENT = Decimal("0.293")
NEGATION_FACTOR = Decimal("-0.74")
DISTANCE_SCALES = (Decimal("1"), Decimal("0.95"), Decimal("0.9"))
BEFORE_CONTRAST_WEIGHT = Decimal("0.5")
AFTER_CONTRAST_WEIGHT = Decimal("1.5")
EXCLAMATION_INCREMENT = Decimal("0.292")
EXCLAMATION_CAP = 4
QUESTION_INCREMENT = Decimal("0.18")
QUESTION_CAP_VALUE = Decimal("0.96")
NORMALIZATION_ALPHA = 15

# Class bounds of the sentiment distribution.
NEGATIVE_BELOW = -0.3333
POSITIVE_ABOVE = 0.3333

_DEC = "decimal(24,9)"

def _d(x: Decimal) -> Column:
    return F.lit(x).cast(_DEC)


def prepare_sentiment_text(clean: DataFrame) -> DataFrame:
    """Originals in every language with text normalised: mentions and links gone, lower case."""
    return originals(clean).withColumn("text", strip_mentions_and_links(F.col("text")))


def sentiment_tokens(text: Column) -> Column:
    """Scoring tokens of a normalised text, in order."""
    pieces = F.split(text, r"\s+")
    trimmed = F.transform(
        pieces,
        lambda t: F.when(
            F.length(F.regexp_replace(t, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")) >= 2,
            F.regexp_replace(t, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""),
        ).otherwise(t),
    )
    return F.filter(trimmed, lambda t: F.length(t) >= 2)


def modifier_values(modifiers: DataFrame) -> dict[str, dict[str, str]]:
    """The kind of each modifier word; the table is a dictionary."""
    return {r["token"]: {"kind": r["kind"]} for r in modifiers.select("token", "kind").collect() if r["token"]}


def weighted_sum(values: Column, contrast: Column) -> Column:
    """The sum of an array of values, null where a token has none, weighed around the first contrast token.

    contrast is that token's place, counted from 1, and 0 without one.
    """
    weight = lambda i: (
        F.when((contrast == 0) | (i + 1 == contrast), _d(Decimal(1)))
        .when(i + 1 < contrast, _d(BEFORE_CONTRAST_WEIGHT))
        .otherwise(_d(AFTER_CONTRAST_WEIGHT))
    )
    weighted = F.transform(values, lambda v, i: F.coalesce(v * weight(i), _d(Decimal(0))).cast(_DEC))
    return F.aggregate(weighted, _d(Decimal(0)), lambda total, v: (total + v).cast(_DEC))


def _token_value(found: Column, i: Column) -> Column:
    """The valence of token i, adjusted by the three before it; null for a token outside the lexicon."""
    valence = F.get(found, i)["v"]
    value, sign = valence, F.signum(valence).cast(_DEC)
    for n, scale in zip((1, 2, 3), DISTANCE_SCALES):
        kind = F.coalesce(F.get(found, i - n)["kind"], F.lit(""))
        step = F.when(kind == "booster", _d(BOOSTER_INCREMENT * scale)).when(kind == "dampener", _d(-BOOSTER_INCREMENT * scale))
        factor = F.when(kind == "negator", _d(NEGATION_FACTOR)).otherwise(_d(Decimal(1)))
        value = (value * factor + F.coalesce(step, _d(Decimal(0))) * sign).cast(_DEC)
    return F.when(valence.isNotNull(), value)


def emphasised_score(s: Column, text: Column) -> Column:
    """The compound score from the sum s and the '!' and '?' marks of the text."""
    excl = F.size(F.split(text, "!", -1)) - 1
    ques = F.size(F.split(text, r"\?", -1)) - 1
    bonus = F.least(excl, F.lit(EXCLAMATION_CAP)).cast(_DEC) * _d(EXCLAMATION_INCREMENT) + (
        F.when(ques > 3, _d(QUESTION_CAP_VALUE))
        .when(ques >= 2, ques.cast(_DEC) * _d(QUESTION_INCREMENT))
        .otherwise(_d(Decimal(0)))
    )
    s0 = F.coalesce(s, F.lit(0).cast(_DEC))
    total = F.when(s0 != 0, s0 + F.signum(s0).cast(_DEC) * bonus).otherwise(s0).cast("double")
    return F.round(total / F.sqrt(total * total + F.lit(NORMALIZATION_ALPHA)), 4)


def score_sentiment(prepared: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Add sentiment in [-1, 1] to normalised posts; a post with no lexicon word scores 0."""
    words = modifier_values(modifiers)
    for r in lexicon.where("token is not null and valence is not null").select("token", "valence").collect():
        words[r["token"]] = {"v": str(r["valence"]), **words.get(r["token"], {})}
    look_up = word_lookup(words, f"v:{_DEC},kind:string")
    found = prepared.withColumn("_found", F.transform(sentiment_tokens(F.col("text")), look_up))
    values = F.transform("_found", lambda _, i: _token_value(F.col("_found"), i))
    contrast = F.array_position(F.transform("_found", lambda w: F.coalesce(w["kind"], F.lit(""))), "contrast")
    summed = found.withColumn("_contrast", contrast).withColumn("_sum", weighted_sum(values, F.col("_contrast")))
    return summed.select(*prepared.columns, emphasised_score(F.col("_sum"), F.col("text")).alias("sentiment"))


# Tie-breakers after tweet_id: copies of one post share its id, text and score, so later keys
# make the choice at the cut repeatable.
POST_TIE_KEYS = ["tweet_id", "favorite_count", "retweet_count", "created_at", "text", "screen_name", "hashtags", "source"]


def _ties(df: DataFrame) -> list[str]:
    return [c for c in POST_TIE_KEYS if c in df.columns]


def most_positive(scored: DataFrame, cap: float = 0.9, k: int = 10) -> DataFrame:
    """The k highest scores at or below cap; the sign is not tested."""
    return top_k(scored.filter(F.col("sentiment") <= cap), "sentiment", _ties(scored), k)


def most_negative(scored: DataFrame, floor: float = -0.9, k: int = 10) -> DataFrame:
    """The k lowest scores at or above floor."""
    return top_k(scored.filter(F.col("sentiment") >= floor), "sentiment", _ties(scored), k, ascending=True)


def neutral_examples(scored: DataFrame, bound: float = 0.1, k: int = 10) -> DataFrame:
    """k rows scoring strictly between -bound and bound, the first by tweet_id."""
    cand = scored.filter((F.col("sentiment") > -bound) & (F.col("sentiment") < bound))
    return cand.orderBy(F.col("tweet_id").asc_nulls_last()).limit(k)


def sentiment_class(score: Column) -> Column:
    return (
        F.when(score < NEGATIVE_BELOW, "negative").when(score > POSITIVE_ABOVE, "positive").otherwise("neutral")
    )


def _class_counts(score: Column) -> list[Column]:
    return [
        F.count_if(score < NEGATIVE_BELOW).alias("negative"),
        F.count_if((score >= NEGATIVE_BELOW) & (score <= POSITIVE_ABOVE)).alias("neutral"),
        F.count_if(score > POSITIVE_ABOVE).alias("positive"),
    ]


def sentiment_distribution(scored: DataFrame) -> DataFrame:
    """Three rows, negative, neutral and positive, with their counts; one pass."""
    wide = scored.agg(*_class_counts(F.col("sentiment")))
    return wide.unpivot([], ["negative", "neutral", "positive"], "sentiment_class", "posts").select(
        "sentiment_class", F.col("posts").cast("bigint")
    )


def _grouped_sentiment(scored: DataFrame, key: str) -> DataFrame:
    return scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("posts"),
        *_class_counts(F.col("sentiment")),
        F.avg("sentiment").alias("mean_sentiment"),
    )


def daily_sentiment(scored: DataFrame) -> DataFrame:
    return _grouped_sentiment(scored, "day")


def sentiment_by_language(scored: DataFrame) -> DataFrame:
    return _grouped_sentiment(scored, "lang")


def hashtag_sentiment(scored: DataFrame) -> DataFrame:
    """Per cleaned tag of scored posts: occurrences and mean sentiment over them."""
    tags = scored.select(F.explode(hashtag_tags(F.col("hashtags"))).alias("hashtag"), "sentiment")
    return tags.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("sentiment").alias("mean_sentiment")
    )


# Reference SQL for DuckDB: the normalised originals.

PREPARE_SENTIMENT_TEXT_SQL = CLEAN_CTE + (
    "SELECT tweet_id, created_at, user_id_str,"
    " regexp_replace(regexp_replace(lower(regexp_replace(text, '@[A-Za-z0-9_]+', '', 'g')), 'http\\S+', '', 'g'),"
    " 'www\\S+', '', 'g') AS text, hashtags, retweet_count, favorite_count, in_reply_to_screen_name, source,"
    " retweeted, lang, place_name, screen_name, day FROM clean WHERE retweeted = false"
)


def _adjust_sql(val: str, kind: str, scale: str) -> str:
    step = f"CAST(0.293 * {scale} AS DECIMAL(24,9)) * sign(v)"
    return (
        f"CAST(CASE WHEN {kind} = 'booster' THEN ({val}) + {step} WHEN {kind} = 'dampener' THEN ({val}) - {step}"
        f" WHEN {kind} = 'negator' THEN ({val}) * -0.74 ELSE ({val}) END AS DECIMAL(24,9))"
    )


_STRIP = r"'^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$'"

# Reference SQL for DuckDB (views posts, lexicon, modifiers): the scoring rules as one query;
# `scored` holds the normalised originals with their sentiment.
SCORED_CTE = (
    CLEAN_CTE[:-1]
    + ", prep AS ("
    + PREPARE_SENTIMENT_TEXT_SQL[len(CLEAN_CTE):]
    + "), texts AS (SELECT DISTINCT text FROM prep),"
    " tok AS (SELECT text, list_filter(list_transform(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+'),"
    f" lambda w: CASE WHEN length(regexp_replace(w, {_STRIP}, '', 'g')) >= 2"
    f" THEN regexp_replace(w, {_STRIP}, '', 'g') ELSE w END), lambda w: length(w) >= 2) AS tk FROM texts),"
    " pos AS (SELECT text, tk, unnest(range(1, len(tk) + 1)) AS i FROM tok),"
    " hits AS (SELECT p.text, p.i, l.valence AS v,"
    " CASE WHEN p.i > 1 THEN p.tk[p.i - 1] END AS p1, CASE WHEN p.i > 2 THEN p.tk[p.i - 2] END AS p2,"
    " CASE WHEN p.i > 3 THEN p.tk[p.i - 3] END AS p3 FROM pos p JOIN lexicon l ON l.token = p.tk[p.i]),"
    " contrast AS (SELECT p.text, min(p.i) AS c FROM pos p JOIN modifiers m ON m.kind = 'contrast'"
    " AND m.token = p.tk[p.i] GROUP BY p.text),"
    " mods AS (SELECT token, kind FROM modifiers WHERE kind IN ('booster', 'dampener', 'negator')),"
    " valued AS (SELECT h.text, h.i, h.v, m1.kind AS k1, m2.kind AS k2, m3.kind AS k3 FROM hits h"
    " LEFT JOIN mods m1 ON m1.token = h.p1 LEFT JOIN mods m2 ON m2.token = h.p2 LEFT JOIN mods m3 ON m3.token = h.p3),"
    f" a1 AS (SELECT *, {_adjust_sql('CAST(v AS DECIMAL(24,9))', 'k1', '1')} AS a FROM valued),"
    f" a2 AS (SELECT text, i, v, k2, k3, {_adjust_sql('a', 'k2', '0.95')} AS a FROM a1),"
    f" a3 AS (SELECT text, i, v, {_adjust_sql('a', 'k3', '0.9')} AS a FROM a2),"
    " sums AS (SELECT x.text, sum(CAST(x.a * CASE WHEN c.c IS NULL THEN 1 WHEN x.i < c.c THEN 0.5"
    " WHEN x.i > c.c THEN 1.5 ELSE 1 END AS DECIMAL(24,9))) AS s FROM a3 x LEFT JOIN contrast c ON c.text = x.text"
    " GROUP BY x.text),"
    " marked AS (SELECT p.*, coalesce(s.s, 0) AS s0, length(p.text) - length(replace(p.text, '!', '')) AS excl,"
    " length(p.text) - length(replace(p.text, '?', '')) AS ques FROM prep p LEFT JOIN sums s ON s.text = p.text),"
    " emphasised AS (SELECT *, CAST(CASE WHEN s0 <> 0 THEN s0 + sign(s0) * (least(excl, 4) * 0.292"
    " + CASE WHEN ques > 3 THEN 0.96 WHEN ques >= 2 THEN ques * 0.18 ELSE 0 END) ELSE s0 END AS DOUBLE) AS t"
    " FROM marked),"
    " scored AS (SELECT tweet_id, created_at, user_id_str, text, hashtags, retweet_count, favorite_count,"
    " in_reply_to_screen_name, source, retweeted, lang, place_name, screen_name, day,"
    " round(t / sqrt(t * t + 15), 4) AS sentiment FROM emphasised)\n"
)
_TIES_SQL = ", ".join(POST_TIE_KEYS)
SCORE_SENTIMENT_SQL = SCORED_CTE + "SELECT * FROM scored"
MOST_POSITIVE_SQL = SCORED_CTE + (
    f"SELECT CAST(row_number() OVER (ORDER BY sentiment DESC, {_TIES_SQL}) AS INT) AS rank, * FROM scored"
    f" WHERE sentiment <= 0.9 ORDER BY sentiment DESC, {_TIES_SQL} LIMIT 10"
)
MOST_NEGATIVE_SQL = SCORED_CTE + (
    f"SELECT CAST(row_number() OVER (ORDER BY sentiment, {_TIES_SQL}) AS INT) AS rank, * FROM scored"
    f" WHERE sentiment >= -0.9 ORDER BY sentiment, {_TIES_SQL} LIMIT 10"
)
_CLASSES_SQL = (
    "count(*) FILTER (WHERE sentiment < -0.3333)::BIGINT AS negative,"
    " count(*) FILTER (WHERE sentiment >= -0.3333 AND sentiment <= 0.3333)::BIGINT AS neutral,"
    " count(*) FILTER (WHERE sentiment > 0.3333)::BIGINT AS positive"
)
SENTIMENT_DISTRIBUTION_SQL = SCORED_CTE + (
    "SELECT 'negative' AS sentiment_class, count(*) FILTER (WHERE sentiment < -0.3333)::BIGINT AS posts FROM scored"
    " UNION ALL SELECT 'neutral', count(*) FILTER (WHERE sentiment >= -0.3333 AND sentiment <= 0.3333)::BIGINT FROM scored"
    " UNION ALL SELECT 'positive', count(*) FILTER (WHERE sentiment > 0.3333)::BIGINT FROM scored"
)
DAILY_SENTIMENT_SQL = SCORED_CTE + (
    f"SELECT day, count(*)::BIGINT AS posts, {_CLASSES_SQL}, avg(sentiment) AS mean_sentiment FROM scored GROUP BY day"
)
SENTIMENT_BY_LANGUAGE_SQL = SCORED_CTE + (
    f"SELECT lang, count(*)::BIGINT AS posts, {_CLASSES_SQL}, avg(sentiment) AS mean_sentiment FROM scored GROUP BY lang"
)
HASHTAG_SENTIMENT_SQL = SCORED_CTE + (
    "SELECT hashtag, count(*)::BIGINT AS posts, avg(sentiment) AS mean_sentiment FROM (SELECT sentiment,"
    " unnest(list_transform(list_filter(string_split(hashtags, ' '), lambda p: p <> '' AND p <> 'NA'),"
    " lambda p: '#' || translate(p, '\"[],', ''))) AS hashtag FROM scored WHERE hashtags IS NOT NULL) GROUP BY hashtag"
)
