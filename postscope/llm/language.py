"""Labelling the languages of texts, also of texts that mix several.

A word's script leaves only the languages written in it. Each word is scored in these by its
letter trigrams, and the best path through the words, where every change of language costs a
penalty, gives spans of one language each.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 15
#: First code points of scripts; each runs up to the next entry.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"),
    (0x0A00, "other indic"), (0x0E00, "thai"), (0x0E80, "other asian"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"),
)
SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_OF = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
NEVER = -1e6


def word_features(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's length and script, and the trigram buckets with each one's word."""
    words = WORD.findall(text.lower())
    if words and not "".join(words).isalpha():  # signs like ½, ² and Ⅷ count as letters in regular expressions
        words = "".join(c if c.isalpha() else " " for c in " ".join(words)).split()
    if not words:
        return np.empty(0, int), np.empty(0, int), np.empty(0, int), np.empty(0, int)
    letters = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    space = letters == 32
    first = np.flatnonzero(space[:-1])  # each word's trigrams begin at the space before it
    scripts = SCRIPT_OF[np.searchsorted(SCRIPT_STARTS, letters[first + 1], "right") - 1]
    inside = np.flatnonzero(~space[1:-1])  # a trigram around a space belongs to no word
    mixed = (letters[:-2] * np.uint64(0x9E3779B97F4A7C15)) ^ (letters[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (letters[2:] * np.uint64(0x165667B19E3779F9))
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    buckets = (mixed[inside] >> np.uint64(49)).astype(np.int64)
    lengths = np.diff(first, append=len(letters) - 1) - 1
    return lengths, scripts, buckets, np.cumsum(space)[inside] - 1


@dataclass
class LanguageModel:
    """languages; scores[bucket, language], log probabilities; allowed[script, language]; share of training words."""

    languages: list[str]
    scores: np.ndarray
    allowed: np.ndarray
    share: np.ndarray


def fit_languages(labelled: DataFrame, sample: int = 20_000, least_share: float = 0.01) -> LanguageModel:
    """The model of labelled texts (columns text, lang), fitted on about `sample` of them.

    The sample is chosen by hash of the text, so equal texts go together. A script belongs to a
    language when at least least_share of the language's words are written in it.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    chosen = min(1.0, sample / max(1, rows.count()))
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(chosen * (1 << 30)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                _, scripts, buckets, _ = word_features(text)
                counts = seen.setdefault(lang, np.zeros(BUCKETS + len(SCRIPT_NAMES), np.int64))
                counts += np.bincount(np.concatenate([buckets, BUCKETS + scripts]), minlength=len(counts))
        for lang, counts in seen.items():
            place = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(place)), pa.array(place, pa.int32()), pa.array(counts[place])], ["lang", "place", "n"])

    found = rows.mapInArrow(count, "lang string, place int, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(languages)))
    counts[found["place"].to_numpy(int), np.searchsorted(languages, found["lang"].to_numpy(str)) if languages else []] = found["n"].to_numpy(float)
    grams, scripts = counts[:BUCKETS] + 0.1, counts[BUCKETS:]
    words = scripts.sum(0)
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32), scripts >= least_share * np.maximum(words, 1), words / max(1, words.sum()))


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The column to take in each row for the highest sum, where each change costs penalty."""
    best = int(scores.sum(0).argmax())
    lead = np.vstack([np.zeros(scores.shape[1]), np.cumsum(scores - scores[:, best : best + 1], 0)])
    if (lead - np.minimum.accumulate(lead)).max() <= penalty:  # no stretch gains enough in another column
        return np.full(len(scores), best)
    came, total = np.empty(scores.shape, np.int64), scores[0].copy()
    stay = np.arange(scores.shape[1])
    for i in range(1, len(scores)):
        top = int(total.argmax())
        came[i] = np.where(total >= total[top] - penalty, stay, top)
        total = np.maximum(total, total[top] - penalty) + scores[i]
    path = np.empty(len(scores), np.int64)
    path[-1] = total.argmax()
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = came[i, path[i]]
    return path


def label_text(text: str | None, model: LanguageModel, penalty: float) -> tuple[str, float, list[dict]]:
    """The main language, its score, and spans: language, first word and number of words."""
    lengths, scripts, buckets, owner = word_features(text or "")
    if not len(lengths) or not model.languages:
        return UNKNOWN, 0.0, []
    starts = np.flatnonzero(np.diff(owner, prepend=-1))  # each word has a trigram at least
    scores = np.add.reduceat(model.scores.take(buckets, 0), starts).astype(np.float64)
    allowed = model.allowed.take(scripts, 0)
    known = allowed.any(1)
    if not allowed.all():
        scores = np.where(known[:, None], np.where(allowed, scores, NEVER), 0.0)
    if not known.any():
        return model.languages[int(model.share.argmax())], 0.0, []
    path = best_path(scores, penalty)
    edges = np.flatnonzero(np.diff(path, prepend=-1, append=-1))
    spans = [{"lang": model.languages[path[a]], "first_word": int(a), "n_words": int(b - a)} for a, b in zip(edges, edges[1:], strict=False)]
    letters = np.bincount(path, lengths * known, len(model.languages))
    main = int(letters.argmax())
    mine = (path == main) & known
    own = scores if mine.all() else scores[mine]
    behind = np.delete(own.sum(0) - own.sum(0)[main], main)
    sure = 1 / (1 + np.exp(np.clip(behind / np.sqrt(len(own)), -50, 50)).sum())
    return model.languages[main], float(sure * letters[main] / letters.sum()), spans


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """doc_id, lang_pred, score and spans for each document, in its place.

    lang_pred is the language of most letters; score is that share of letters times the confidence
    in it. Texts that are null or have no letters get 'und' and 0, as does everything when the
    model knows no language. Texts in scripts the model has never seen get its most common
    language with a score of 0.
    """
    found = "lang_pred string, score double, spans array<struct<lang:string,first_word:int,n_words:int>>"

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))
        for batch in batches:
            langs, scores, spans = zip(*[label_text(t.as_py(), model, penalty) for t in batch["text"]], strict=True) if batch.num_rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, kind)], ["doc_id", "lang_pred", "score", "spans"])
        pa.default_memory_pool().release_unused()  # workers live on, and later work needs the memory

    return docs.select("doc_id", "text").mapInArrow(label, f"{docs.select('doc_id').schema.simpleString()[7:-1].replace(':', ' ')}, {found}")
