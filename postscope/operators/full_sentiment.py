"""The published compound-sentiment method with all of its rules, over a full-size lexicon.

Beyond the rules of the lexicon scorer, the published method (Hutto and Gilbert, ICWSM 2014) also
heeds capitals, idioms and phrases. The lexicon has entries of three kinds: a word has a valence of
its own, an idiom of two or three words means something else together, and a phrase such as
"kind of" strengthens or weakens what follows. A word outside any phrase gets a value:

1. It starts with its valence, 0.733 further from 0 when it is in capitals and some token is not.
2. The three tokens before it act one by one, nearest first, unless they are lexicon words. A
   booster moves the value away from 0 and a dampener towards it, by 0.293 at scale 1, 0.95 and 0.9;
   one in capitals moves it 0.733 further away. A negator or a token with "n't" multiplies it by
   -0.74, but "never" before "so" or "this" by 1.25, and "without" before "doubt" by 1.
3. The longest idiom that ends at the word replaces the value.
4. Each phrase within the three tokens adds its valence.
5. "least" directly before multiplies it by -0.74, except after "at" or "very".

Tokens, contrast, sum, emphasis and rounding are the lexicon scorer's. Each post is scored in its row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postscope.functions.words import word_lookup
from postscope.operators.search import originals
from postscope.operators.sentiment import (
    _DEC,
    _d,
    BOOSTER_INCREMENT,
    DISTANCE_SCALES,
    NEGATION_FACTOR,
    emphasised_score,
    modifier_values,
    sentiment_tokens,
    weighted_sum,
)

CAPS_INCREMENT = Decimal("0.733")
NEVER_SO_FACTOR = Decimal("1.25")
ONE, ZERO = Decimal(1), Decimal(0)


def prepare_full_text(clean: DataFrame) -> DataFrame:
    """Originals with mentions and links removed, case kept."""
    t = F.regexp_replace(F.col("text"), r"@[A-Za-z0-9_]+", "")
    t = F.regexp_replace(t, r"(?i)http\S+", "")
    t = F.regexp_replace(t, r"(?i)www\S+", "")
    return originals(clean).withColumn("text", t)


def _is_caps(token: Column) -> Column:
    return (token == F.upper(token)) & (token != F.lower(token))


def _away(value: Column, by: Column) -> Column:
    """value moved away from 0."""
    return (value + F.when(value < 0, -by).otherwise(by)).cast(_DEC)


def _after(value: Column, tokens: Column, at: Column, scale: Decimal) -> Column:
    """value after the token at a place before it has acted."""
    token, follower = F.get(tokens, at), F.coalesce(F.get(tokens, at + 1)["low"], F.lit(""))
    low, kind = F.coalesce(token["low"], F.lit("")), F.coalesce(token["kind"], F.lit(""))
    acts = token["word"].isNull()
    step = F.when(acts & (kind == "booster"), _d(BOOSTER_INCREMENT)).when(acts & (kind == "dampener"), _d(-BOOSTER_INCREMENT))
    step = (step + F.when(token["loud"], _d(CAPS_INCREMENT)).otherwise(_d(ZERO))) * _d(scale)
    factor = (
        F.when(~acts, _d(ONE))
        .when((low == "never") & follower.isin("so", "this"), _d(NEVER_SO_FACTOR))
        .when((low == "without") & (follower == "doubt"), _d(ONE))
        .when((kind == "negator") | low.contains("n't"), _d(NEGATION_FACTOR))
        .otherwise(_d(ONE))
    )
    return F.transform(F.array((value * factor).cast(_DEC)), lambda v: _away(v, F.coalesce(step, _d(ZERO)).cast(_DEC)))[0]


def full_rule_sentiment(prepared: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Add sentiment in [-1, 1] to originals whose case is kept.

    lexicon has entry, kind (word, idiom or phrase) and valence; modifiers has token and kind. Both
    are dictionaries. Null and empty texts score 0.
    """
    entries = modifier_values(modifiers)
    for r in lexicon.where("entry is not null and valence is not null").select("entry", "kind", "valence").collect():
        entries[r["entry"]] = {r["kind"]: str(r["valence"]), **entries.get(r["entry"], {})}
    look_up = word_lookup(entries, f"word:{_DEC},idiom:{_DEC},phrase:{_DEC},kind:string")

    plain = prepared.withColumn("_plain", F.coalesce(sentiment_tokens(F.col("text")), F.array().cast("array<string>")))
    marked = plain.withColumn("_low", F.transform("_plain", F.lower)).withColumn("_mixed", F.exists("_plain", lambda t: ~_is_caps(t)))
    low = F.col("_low")
    pair = lambda i: look_up(F.concat_ws(" ", F.get(low, i), F.get(low, i + 1)))["phrase"]

    def facts(token: Column, i: Column) -> Column:
        own = F.transform(F.array(F.get(low, i)), look_up)[0]
        return F.struct(F.get(low, i).alias("low"), own["word"].alias("word"), own["kind"].alias("kind"), (_is_caps(token) & F.col("_mixed")).alias("loud"), pair(i).alias("phrase"))

    known = marked.withColumn("_tokens", F.transform("_plain", facts))
    tokens = F.col("_tokens")

    def value(token: Column, i: Column) -> Column:
        v = _away(token["word"], F.when(token["loud"], _d(CAPS_INCREMENT)).otherwise(_d(ZERO)))
        for n, scale in zip((1, 2, 3), DISTANCE_SCALES):
            v = _after(v, tokens, i - n, scale)
        two = F.concat(F.get(low, i - 1), F.lit(" "), token["low"])
        v = F.coalesce(look_up(F.concat(F.get(low, i - 2), F.lit(" "), two))["idiom"], look_up(two)["idiom"], v)
        for n in (2, 3):
            v = v + F.coalesce(F.get(tokens, i - n)["phrase"], _d(ZERO))
        before = F.coalesce(F.get(low, i - 2), F.lit(""))
        least = (F.coalesce(F.get(low, i - 1), F.lit("")) == "least") & ~before.isin("at", "very")
        v = (v * F.when(least, _d(NEGATION_FACTOR)).otherwise(_d(ONE))).cast(_DEC)
        apart = token["phrase"].isNull() & F.get(tokens, i - 1)["phrase"].isNull()
        return F.when(token["word"].isNotNull() & apart, v)

    contrast = F.array_position(F.transform("_tokens", lambda t: F.coalesce(t["kind"], F.lit(""))), "contrast")
    summed = known.withColumn("_contrast", contrast).withColumn("_sum", weighted_sum(F.transform("_tokens", value), F.col("_contrast")))
    return summed.select(*prepared.columns, F.coalesce(emphasised_score(F.col("_sum"), F.col("text")), F.lit(0.0)).alias("sentiment"))
