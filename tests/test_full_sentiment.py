import math
import re
from decimal import Decimal

from builders import raw_rows
from postscope.operators import full_sentiment as FS
from postscope.operators.cleaning import clean_posts
from postscope.plans import jobs

# A made-up lexicon and modifier list, for worked examples of the full rule set.
LEXICON = [
    ("good", "word", "1.9"), ("bad", "word", "-2.5"), ("kind", "word", "1.5"), ("bomb", "word", "-2"),
    ("the bomb", "idiom", "3"), ("not the bomb", "idiom", "-1"), ("kind of", "phrase", "-0.293"),
]
MODIFIERS = [("not", "negator"), ("never", "negator"), ("without", "negator"), ("very", "booster"), ("slightly", "dampener"), ("but", "contrast")]


def _norm(s):
    return round(s / math.sqrt(s * s + 15), 4)


def test_worked_examples(spark):
    examples = {
        "very not good": -0.3988,
        "GOOD day": _norm(1.9 + 0.733),  # capitals among other words
        "GOOD DAY": _norm(1.9),  # capitals everywhere
        "isn't good": _norm(1.9 * -0.74),
        "never so good": _norm(1.9 * 1.25),
        "without doubt good": _norm(1.9),
        "least good": _norm(1.9 * -0.74),
        "at least good": _norm(1.9),
        "kind of day": 0.0,  # a word inside a phrase has no value
        "kind of good": _norm(1.9 - 0.293),
        "VERY good day": _norm(1.9 + 0.293 + 0.733),
        "that is the bomb": _norm(3),
        "not the bomb": _norm(-1),  # the longest idiom
        "good but bad": _norm(0.95 - 3.75),
        "nothing at all": 0.0,
        "": 0.0,
    }
    lexicon = spark.createDataFrame([(e, k, Decimal(v)) for e, k, v in LEXICON], "entry string, kind string, valence decimal(4,3)")
    modifiers = spark.createDataFrame(MODIFIERS, "token string, kind string")
    raw = raw_rows(spark, [{"tweet_id": str(i), "text": t} for i, t in enumerate(examples)])
    scored = FS.full_rule_sentiment(FS.prepare_full_text(clean_posts(raw)), lexicon, modifiers)
    got = {r.text: r.sentiment for r in scored.collect()}
    assert got == examples


def _tokens(text):
    out = []
    for piece in re.split(r"[ \t\n\x0b\f\r]+", text):
        inner = re.sub(r"^[\W_]+|[\W_]+$", "", piece)
        out.append(inner if len(inner) >= 2 else piece)
    return [t for t in out if len(t) >= 2]


def _brute_force(text, lexicon, modifiers):
    toks = _tokens(text)
    low = [t.lower() for t in toks]
    some_quiet = any(not t.isupper() for t in toks)
    phrase = [lexicon["phrase"].get(" ".join(low[i : i + 2])) for i in range(len(low))]
    at = next((i for i, t in enumerate(low) if modifiers.get(t) == "contrast"), None)
    total = 0.0
    for i, t in enumerate(low):
        if t not in lexicon["word"] or phrase[i] is not None or (i and phrase[i - 1] is not None):
            continue
        v = lexicon["word"][t]
        v += math.copysign(0.733 if toks[i].isupper() and some_quiet else 0, v)
        for j, scale in ((i - 1, 1), (i - 2, 0.95), (i - 3, 0.9)):
            if j < 0 or low[j] in lexicon["word"]:
                continue
            kind = modifiers.get(low[j])
            if kind in ("booster", "dampener"):
                step = (0.293 if kind == "booster" else -0.293) + (0.733 if toks[j].isupper() and some_quiet else 0)
                v += math.copysign(1, v) * step * scale
            elif low[j] == "never" and low[j + 1] in ("so", "this"):
                v *= 1.25
            elif low[j] == "without" and low[j + 1] == "doubt":
                pass
            elif kind == "negator" or "n't" in low[j]:
                v *= -0.74
        for size in (3, 2):
            if i + 1 >= size and (idiom := " ".join(low[i + 1 - size : i + 1])) in lexicon["idiom"]:
                v = lexicon["idiom"][idiom]
                break
        v += sum(phrase[j] for j in (i - 3, i - 2) if j >= 0 and phrase[j] is not None)
        if i and low[i - 1] == "least" and not (i > 1 and low[i - 2] in ("at", "very")):
            v *= -0.74
        total += v * (1 if at is None or i == at else 0.5 if i < at else 1.5)
    marks = text.count("?")
    extra = min(text.count("!"), 4) * 0.292 + (0.96 if marks > 3 else marks * 0.18 if marks >= 2 else 0)
    total += math.copysign(extra, total) if abs(total) > 1e-9 else 0
    return total / math.sqrt(total * total + 15)


def test_job_matches_brute_force(spark, data_root):
    tables = f"{data_root}/sf0.001"
    lexicon = {"word": {}, "idiom": {}, "phrase": {}}
    for r in spark.read.parquet(f"{tables}/lexicon_full.parquet").collect():
        lexicon[r.kind][r.entry] = float(r.valence)
    modifiers = {r.token: r.kind for r in spark.read.parquet(f"{tables}/modifiers.parquet").collect()}
    rows = jobs.full_rule_sentiment(spark, tables).collect()
    assert sum(r.sentiment != 0 for r in rows) > len(rows) / 4
    for r in rows:
        assert abs(r.sentiment - _brute_force(r.text, lexicon, modifiers)) < 6e-5, r.text
