import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from builders import raw_rows
from postscope.operators import sentiment as N
from postscope.operators.cleaning import clean_posts
from postscope.plans import jobs
from postscope.plans.tables import word_table

_EDGE = re.compile(r"^[^\w]+|[^\w]+$", re.UNICODE)


def _strip(tok: str) -> str:
    # Letters and digits only at the ends: \w without the underscore.
    out = tok
    while out and not (out[0].isalnum()):
        out = out[1:]
    while out and not (out[-1].isalnum()):
        out = out[:-1]
    return out


def brute_score(text: str, lexicon: dict, kinds: dict) -> float:
    """The scoring rules written out directly, one text at a time."""
    toks = []
    for t in re.split(r"[ \t\n\x0b\f\r]+", text):
        s = _strip(t)
        w = s if len(s) >= 2 else t
        if len(w) >= 2:
            toks.append(w)
    contrast = next((i for i, t in enumerate(toks) if kinds.get(t) == "contrast"), None)
    total = Decimal(0)
    for i, t in enumerate(toks):
        if t not in lexicon:
            continue
        v = lexicon[t]
        sign = Decimal(1) if v > 0 else Decimal(-1) if v < 0 else Decimal(0)
        val = v
        for dist, scale in ((1, Decimal("1")), (2, Decimal("0.95")), (3, Decimal("0.9"))):
            if i - dist < 0:
                break
            k = kinds.get(toks[i - dist])
            if k == "booster":
                val += Decimal("0.293") * scale * sign
            elif k == "dampener":
                val -= Decimal("0.293") * scale * sign
            elif k == "negator":
                val *= Decimal("-0.74")
        if contrast is not None:
            val *= Decimal("0.5") if i < contrast else Decimal("1.5") if i > contrast else Decimal(1)
        total += val
    if total != 0:
        excl = min(text.count("!"), 4)
        q = text.count("?")
        bonus = Decimal("0.292") * excl + (Decimal("0.96") if q > 3 else Decimal("0.18") * q if q >= 2 else 0)
        total += bonus if total > 0 else -bonus
    s = float(total)
    score = s / math.sqrt(s * s + 15)
    return float(Decimal(repr(score)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def _tables(spark, tables_dir):
    lex = word_table(spark, tables_dir, "lexicon")
    mods = word_table(spark, tables_dir, "modifiers")
    lexicon = {r.token: Decimal(str(r.valence)) for r in lex.collect()}
    kinds = {r.token: r.kind for r in mods.collect()}
    return lex, mods, lexicon, kinds


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_match_direct_rules(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    lex, mods, lexicon, kinds = _tables(spark, tables)
    scored = jobs.score_sentiment(spark, tables).select("text", "sentiment").collect()
    assert scored
    bad = [(r.text, r.sentiment, brute_score(r.text, lexicon, kinds)) for r in scored
           if abs(r.sentiment - brute_score(r.text, lexicon, kinds)) > 1e-9]
    assert not bad, bad[:3]


def _small_tables(spark):
    # A made-up lexicon and modifier list, for the worked examples of the scoring rules.
    lex = spark.createDataFrame(
        [("good", Decimal("1.9")), ("great", Decimal("3.1")), ("love", Decimal("3.2")), ("brilliant", Decimal("2.8")),
         ("kissing", Decimal("2.7")), ("fine", Decimal("0.8")), ("bad", Decimal("-2.5")), ("awful", Decimal("-2.0")),
         ("hate", Decimal("-2.7"))],
        "token string, valence decimal(3,1)",
    )
    mods = spark.createDataFrame(
        [("not", "negator"), ("never", "negator"), ("don't", "negator"), ("very", "booster"),
         ("slightly", "dampener"), ("but", "contrast")],
        "token string, kind string",
    )
    return lex, mods


def _score_texts(spark, texts, lex, mods):
    raw = raw_rows(spark, [{"tweet_id": str(i), "text": t} for i, t in enumerate(texts)])
    scored = N.score_sentiment(N.prepare_sentiment_text(clean_posts(raw)), lex, mods)
    return {int(r.tweet_id): r.sentiment for r in scored.collect()}


def test_worked_examples(spark):
    lex, mods = _small_tables(spark)
    texts = [
        "good day, not kissing",          # 1.9 + 2.7 x -0.74 = -0.098
        "brilliant love never hate",       # 2.8 + 3.2 + 2.7 x 0.74 = 7.998
        "nothing here",                    # no lexicon word
        "very good",                       # 1.9 + 0.293
        "slightly bad",                    # -2.5 + 0.293
        "good but awful",                  # 0.5 x 1.9 + 1.5 x -2.0
        "good!!",                          # 1.9 + 2 x 0.292
        "good??",                          # 1.9 + 2 x 0.18
        "good????",                        # 1.9 + 0.96
        "nothing!!!",                      # 0 stays 0
        "@user Good http://x.y www.z",     # mention and links removed, lower-cased
        ":) (good)",                       # punctuation stripped from both ends
    ]
    got = _score_texts(spark, texts, lex, mods)

    def norm(s):
        return float(Decimal(repr(s / math.sqrt(s * s + 15))).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))

    assert got[0] == -0.0253
    assert got[1] == 0.9
    assert got[2] == 0.0
    assert got[3] == norm(1.9 + 0.293)
    assert got[4] == norm(-2.5 + 0.293)
    assert got[5] == norm(0.95 - 3.0)
    assert got[6] == norm(1.9 + 0.584)
    assert got[7] == norm(1.9 + 0.36)
    assert got[8] == norm(1.9 + 0.96)
    assert got[9] == 0.0
    assert got[10] == norm(1.9)
    assert got[11] == norm(1.9)


def _scored_frame(spark, scores):
    return spark.createDataFrame([(str(i), s) for i, s in enumerate(scores)], "tweet_id string, sentiment double")


def test_extract_bounds_include_their_ends(spark):
    pos = N.most_positive(_scored_frame(spark, [0.95, 0.9, -0.2])).collect()
    assert [r.sentiment for r in pos] == [0.9, -0.2]
    neg = N.most_negative(_scored_frame(spark, [-0.95, -0.9, 0.3])).collect()
    assert [r.sentiment for r in neg] == [-0.9, 0.3]
    neutral = N.neutral_examples(_scored_frame(spark, [-0.1, 0.0999, 0.1])).collect()
    assert [r.sentiment for r in neutral] == [0.0999]


def test_distribution_classes(spark):
    dist = {r.sentiment_class: r.posts for r in N.sentiment_distribution(_scored_frame(spark, [-0.3334, -0.3333, 0.3333, 0.3334])).collect()}
    assert dist == {"negative": 1, "neutral": 2, "positive": 1}
    empty = {r.sentiment_class: r.posts for r in N.sentiment_distribution(_scored_frame(spark, [0.0])).collect()}
    assert empty == {"negative": 0, "neutral": 1, "positive": 0}


def test_grouped_sentiment_adds_up(spark, data_root):
    tables = f"{data_root}/sf0.01"
    scored = jobs.score_sentiment(spark, tables)
    n = scored.count()
    dist = jobs.sentiment_distribution(spark, tables).agg(F.sum("posts")).first()[0]
    assert dist == n
    daily = jobs.daily_sentiment(spark, tables)
    assert daily.agg(F.sum("posts")).first()[0] == n
    assert daily.filter(F.col("negative") + F.col("neutral") + F.col("positive") != F.col("posts")).count() == 0
    by_lang = jobs.sentiment_by_language(spark, tables)
    assert by_lang.agg(F.sum("posts")).first()[0] == n


def test_scores_do_not_depend_on_partitioning(spark, data_root):
    tables = f"{data_root}/sf0.01"
    lex, mods = word_table(spark, tables, "lexicon"), word_table(spark, tables, "modifiers")
    prepared = N.prepare_sentiment_text(jobs.clean_posts(spark, tables))
    a = N.score_sentiment(prepared, lex, mods).select("tweet_id", "text", "sentiment")
    b = N.score_sentiment(prepared.repartition(3), lex, mods).select("tweet_id", "text", "sentiment")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_posts_are_scored_in_place(spark, data_root):
    tables = f"{data_root}/sf0.001"
    for job in (jobs.score_sentiment, jobs.full_rule_sentiment):
        assert "Exchange" not in job(spark, tables)._jdf.queryExecution().executedPlan().toString()
