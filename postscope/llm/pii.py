"""Finding and redacting personal data in documents.

Strict patterns find what surely is personal data. Loose patterns propose further, overlapping
spans; gradient-boosted trees score them by format and context, and a threshold for each kind
selects redactions. The trees learn from the loose matches themselves: those that a strict rule
confirms are positive. As strict rules confirm only a share of what is private (a card number with
one wrong digit is not confirmed), scores are divided by that share, the mean score of
confirmed matches held out from the fit, before they are compared with the threshold.

All text work is done by column expressions in one pass; the trees are applied as an expression.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postscope.workspace import fresh_dir

#: How tables are stored that whole texts come along in: in small row groups, as each task holds one, and well compressed.
WITH_TEXTS = {"parquet.block.size": 32 << 20, "compression": "zstd"}
KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and start conditions keep each match linear in the text's length; the
# matches are those of the plain patterns.
_NAME = "[A-Za-z0-9._%+-]"
_ANY_NAME = r"[\p{L}\p{M}\p{N}._%+-]"
STRICT = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: The looser patterns that propose spans, by the kind they give.
LOOSE = {
    "like_email": rf"(?<!{_ANY_NAME})(?<!{_ANY_NAME}'){_ANY_NAME}++(?:'{_ANY_NAME}++)*+@\[?+(?:[._-]*+[\p{{L}}\p{{M}}\p{{N}}])++",
    "like_ip": r"(?<![0-9.])[0-9]{1,4}+(?:\.[0-9]{1,4}+){3,5}+",
    "like_card": r"(?<![0-9])[0-9]{2,}+(?:[ .-][0-9]{2,}+)*+",
    "like_phone": r"\+?\(?[0-9]++(?:[ ().-]{1,3}+[0-9]++)++",
    "secret": r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+",
}
#: A character without which no match of the kind exists.
NEEDS = {"email": "@", "like_email": "@", "phone": r"\+"}
SPAN = "struct<kind:string,start:bigint,end:bigint,value:string,before:string>"
FEATURES = ("length", "digits", "letters", "dots", "other separators", "plus signs", "distinct characters", "quoted", "after an equals sign or colon", "kind")
SECRET_NAMES = r"(?i)(?:key|token|secret|password|passwd|pwd|bearer)[\s\"':=]{1,6}$"
CONTEXT = 24
#: Items of a text that are worked on together. Arrays are copied as they grow, so long ones are put together from parts.
BLOCK = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value worked out once however often use refers to it."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    last = F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda block: F.slice(items, block * BLOCK + 1, F.lit(BLOCK)))


def _walk(items: Column, after: Callable[[Column, Column], Column], give: Callable[[Column, Column], Column], kind: str) -> Column:
    """All that give(place, item) gives, an array for each item in order; after(place, item) is the next place, the first 0."""
    none = F.array().cast(f"array<{kind}>")

    def within(block: Column, place: Column) -> Column:
        step = lambda state, item: F.struct(after(state["at"], item).alias("at"), F.concat(state["given"], give(state["at"], item)).alias("given"))
        return F.aggregate(block, F.struct(place.alias("at"), none.alias("given")), step)["given"]

    def through(blocks: Column) -> Column:
        following = lambda places, block: F.concat(places, F.array(F.aggregate(block, F.element_at(places, -1), after)))
        places = F.aggregate(F.slice(blocks, F.lit(1), F.size(blocks) - 1), F.array(F.lit(0).cast("long")), following)
        return F.flatten(F.zip_with(blocks, places, within))

    return _let(items, lambda own: _let(_blocks(own), through))


def _find(text: Column, pattern: str, kind: str, valid: Callable[[Column], Column]) -> Column:
    """Spans of a pattern's matches that are valid; places come from the gaps between matches."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.array().cast(f"array<{SPAN}>")
    after = lambda at, piece: at + F.length(piece["gap"]) + F.coalesce(F.length(piece["value"]), F.lit(0))

    def give(at: Column, piece: Column) -> Column:
        gap, value = piece["gap"], piece["value"]
        begin = at + F.length(gap)
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), (begin + F.length(value)).alias("end"), value.alias("value"), F.substring(gap, -CONTEXT, CONTEXT).alias("before"))
        return F.when(value.isNotNull() & valid(value), F.array(span)).otherwise(none)

    return F.when(text.rlike(NEEDS.get(kind, "[0-9]")), _walk(pieces, after, give, SPAN)).otherwise(none)


def _count(value: Column, characters: str) -> Column:
    return F.length(value) - F.length(F.translate(value, characters, ""))


DIGITS = "0123456789"


def _luhn(value: Column) -> Column:
    digits = F.reverse(F.translate(value, " -", ""))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """What a strict match must satisfy besides its pattern."""
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(_count(value, DIGITS).between(13, 19), _luhn(value)).otherwise(False)
    if kind == "phone":
        return _count(value, DIGITS).between(9, 15)
    return F.lit(True)


def _proposes(kind: str, value: Column) -> Column:
    if kind == "secret":
        return value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return {"like_card": _count(value, DIGITS).between(13, 19), "like_phone": _count(value, DIGITS).between(7, 15)}.get(kind, F.lit(True))


def _reaches(spans: Column) -> Column:
    """Spans in blocks, each with the places it reaches from and to, so that a search passes most of them over."""
    ends = lambda block: (F.array_min(F.transform(block, lambda s: s["start"])).alias("start"), F.array_max(F.transform(block, lambda s: s["end"])).alias("end"))
    return F.transform(_blocks(spans), lambda block: F.struct(*ends(block), block.alias("spans")))


def _any(reaches: Column, test: Callable[[Column], Column]) -> Column:
    """Whether a span passes the test, which a block with such a span passes too."""
    return F.exists(reaches, lambda block: F.when(test(block), F.exists(block["spans"], test)).otherwise(False))


def _overlaps(span: Column, reaches: Column) -> Column:
    return _any(reaches, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))


def _covered(span: Column, reaches: Column) -> Column:
    return _any(reaches, lambda other: (other["start"] <= span["start"]) & (span["end"] <= other["end"]))


def _features(span: Column) -> Column:
    value, before = span["value"], span["before"]
    length, digits = F.length(value), _count(value, DIGITS)
    letters = F.length(F.regexp_replace(value, "[^A-Za-z]+", ""))
    dots, plus = _count(value, "."), _count(value, "+")
    distinct = F.size(F.array_distinct(F.split(F.substring(value, 1, 64), "")))
    kind = F.array_position(F.array(*map(F.lit, LOOSE)), span["kind"])
    numbers = (length, digits, letters, dots, length - digits - letters - dots - plus, plus, distinct, before.rlike("[\"'(<]$").cast("int"), before.rlike("[=:][\\s\"']*$").cast("int"), kind)
    return F.array(*[x.cast("double") for x in numbers])


def find_spans(docs: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, sure (strict spans by kind, then start) and proposed (loose spans with features and label), and the columns in `also`."""
    text = F.coalesce("text", F.lit(""))
    strict = docs.select("doc_id", text.alias("text"), *also).select(
        "doc_id", "text", *also, F.concat(*[_find(F.col("text"), STRICT[k], k, lambda v, k=k: is_valid(k, v)) for k in KINDS]).alias("sure")
    )
    loose = F.concat(*[_find(F.col("text"), pattern, k, lambda v, k=k: _proposes(k, v)) for k, pattern in LOOSE.items()])
    confirmed = lambda s, sure: F.when(s["kind"] == "secret", s["before"].rlike(SECRET_NAMES)).otherwise(_overlaps(s, sure))
    judge = lambda s, sure: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), _features(s).alias("features"), confirmed(s, sure).alias("confirmed"))
    judged = _let(_reaches(F.col("sure")), lambda sure: F.transform("loose", lambda s: judge(s, sure)))
    plain = F.transform("sure", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return strict.withColumn("loose", loose).select("doc_id", F.xxhash64("text").alias("text_hash"), plain.alias("sure"), judged.alias("proposed"), *also)


def _tree(node, features: Column) -> Column:
    """A fitted tree as an expression."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(features[split.featureIndex()] <= split.threshold(), _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


def _score(model: GBTClassificationModel, features: Column) -> Column:
    total = F.lit(0.0)
    for weight, tree in zip(model.treeWeights, model.trees, strict=True):
        total = total + F.lit(float(weight)) * _tree(tree._call_java("rootNode"), features)
    return 1 / (1 + F.exp(-2 * total))


def fit_scores(proposed: DataFrame, sample: int = 20_000, least_confirmed: int = 10) -> tuple[GBTClassificationModel, dict[str, float]] | None:
    """The trees, and for every kind the mean score of held-out confirmed spans; None without both labels.

    Half of the spans, by hash, are for the fit, which takes at most `sample` in equal parts by kind,
    so that a common kind leaves room for rare ones. The means are over all confirmed spans of the
    other half. A kind with fewer than least_confirmed there gets the mean over all kinds.
    """
    key = F.xxhash64("doc_id", "text_hash", "start", "kind")
    rows = proposed.select("kind", "features", F.col("confirmed").cast("double").alias("label"), key.alias("key"))
    parts = [rows.where((F.col("kind") == kind) & (F.col("key") % 2 == 0)).orderBy("key").limit(sample // len(LOOSE)) for kind in LOOSE]
    fit = reduce(DataFrame.union, parts).select(array_to_vector("features").alias("features"), "label").persist()
    try:
        if fit.select("label").distinct().count() < 2:
            return None
        model = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=7).fit(fit)
    finally:
        fit.unpersist()
    held = rows.where("key % 2 <> 0 and label = 1").groupBy("kind").agg(F.sum(_score(model, F.col("features"))).alias("total"), F.count("*").alias("n")).collect()
    pooled = sum(r["total"] for r in held) / sum(r["n"] for r in held) if held else 1.0
    return model, dict.fromkeys(LOOSE, pooled) | {r["kind"]: r["total"] / r["n"] for r in held if r["n"] >= least_confirmed}


def personal_spans(docs: DataFrame, least: float = 0.5, also: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, text_hash, sure and added: arrays of (kind, start, end), in code points, end exclusive.

    added holds proposed spans that are confirmed, as secrets are by their names, or have a calibrated
    score of at least `least`. Those that a sure span or an earlier added one covers wholly are left
    out; one that reaches further stays, and overlaps it. A null text has no spans, and repeated rows
    each get theirs. Spans found are written once to the shared folder, with the columns in `also`.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "pii")
    find_spans(docs, also).write.options(**WITH_TEXTS).parquet(path)
    found = spark.read.parquet(path)
    fitted = fit_scores(found.select("doc_id", "text_hash", F.inline("proposed")))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    private = lambda s: s["confirmed"]
    if fitted is not None:
        model, means = fitted
        cut = F.create_map(*[F.lit(x) for kind, mean in means.items() for x in (kind, least * mean)])
        private = lambda s: s["confirmed"] | (_score(model, s["features"]) >= cut[s["kind"]])
    chosen = _let(_reaches(F.col("sure")), lambda sure: F.filter("proposed", lambda s: private(s) & ~_covered(s, sure)))
    ordered = F.array_sort(F.transform(chosen, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind"))))
    span = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), (-s["back"]).alias("end"))
    further = _walk(ordered, lambda at, s: F.greatest(at, -s["back"]), lambda at, s: F.when(-s["back"] > at, F.array(span(s))).otherwise(none), "struct<kind:string,start:bigint,end:bigint>")
    return found.select("doc_id", "text_hash", "sure", F.when(F.size("proposed") > 0, further).otherwise(none).alias("added"), *also)


def spans_text(spans: Column) -> Column:
    """kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """docs with each span of personal data in text replaced by its kind in brackets, and n_chars anew.

    Other columns stay. Null texts stay null. Spans that overlap are replaced once, by the first's kind.
    """
    names = docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in names]).alias("row"), "doc_id", "text")
    found = F.concat("sure", "added")
    marked = personal_spans(rows, also=("row",)).select("row", F.when(F.size(found) > 0, found).alias("spans"))
    text = F.col("row.text")
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    mark = lambda s: F.concat(F.lit("["), F.upper(F.regexp_replace(s["kind"], "^like_", "")), F.lit("]"))
    kind = "struct<start:bigint,end:bigint,mark:string>"

    def gap_before(at: Column, s: Column) -> Column:
        gap = F.struct(at.alias("start"), s["start"].alias("end"), mark(s).alias("mark"))
        return F.when(s["start"] < at, F.array().cast(f"array<{kind}>")).otherwise(F.array(gap))

    def cut(source: Column, start: Column, end: Column) -> Column:
        return F.substring(source, (start + 1).cast("int"), (end - start).cast("int"))

    def parts(gaps: Column) -> Column:  # a place far into a text takes long to find, so a block's text is cut out first
        first = F.get(gaps, F.lit(0))["start"]
        own = cut(text, first, F.get(gaps, F.size(gaps) - 1)["end"])
        return _let(own, lambda own: F.transform(gaps, lambda gap: F.concat(cut(own, gap["start"] - first, gap["end"] - first), gap["mark"])))

    gaps = _walk(ordered, lambda at, s: F.greatest(at, s["end"]), gap_before, kind)
    kept = _let(gaps, lambda gaps: F.flatten(F.transform(_blocks(gaps), parts)))
    rest = cut(text, F.array_max(F.transform("spans", lambda s: s["end"])), F.length(text))
    new_text = F.when(F.col("spans").isNull(), text).otherwise(F.concat(F.array_join(kept, ""), rest))
    clean = marked.withColumn("clean", new_text)
    changed = {"text": F.col("clean"), "n_chars": F.when(F.col("spans").isNull(), F.col("row.n_chars")).otherwise(F.length("clean").cast("long")) if "n_chars" in names else None}
    return clean.select(*[changed[name].alias(name) if name in changed else F.col(f"row.`{name}`").alias(name) for name in names])
