"""Encoding and decoding with a SentencePiece model.

When none of the model's pieces crosses a whitespace marker, a text is the sequence of its marked
words, and each can be segmented alone: every distinct one is encoded and decoded once, and the
results are joined back by position. Other models encode whole texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.llm.chunks import ChunkTable

MARK = "▁"
TEXTS_AT_ONCE = 500


class Segment(NamedTuple):
    """A chunk's ids as decimals joined by spaces, how many there are, and the text they decode to."""

    ids: str
    n: int
    text: str


@cache
def _processor(model_path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def splits_at_marks(model_path: str) -> bool:
    """Whether marked words can be segmented alone: no piece crosses a marker and texts stay as they are."""
    model = _processor(model_path)
    pieces = (model.id_to_piece(i) for i in range(model.vocab_size()))
    probe = "  a  \tﬁ b "
    return model.normalize(probe) == MARK + probe.replace(" ", MARK) and not any(MARK in piece.lstrip(MARK) for piece in pieces)


@cache
def segments(model_path: str) -> ChunkTable[Segment]:
    """A table to the segments of a model, by marked word where the model allows it."""
    model, by_word = _processor(model_path), splits_at_marks(model_path)

    def segment(ids: list[int]) -> Segment:
        return Segment(" ".join(map(str, ids)), len(ids), model.decode(ids))

    def encode(words: list[str]) -> list[Segment | None]:
        if not by_word:
            return [None] * len(words)
        found = model.encode(words, num_threads=1)  # the model sets the marker before each
        return [segment(ids) if word and MARK not in word else None for word, ids in zip(words, found, strict=True)]

    return ChunkTable(lambda text: text.split(" "), encode, lambda text: [segment(model.encode(text, num_threads=1))] if text else [])


def encode_and_decode(docs: DataFrame, model_path: str, end_id: int = 2, with_text: bool = False) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 of each whole text, closed by end_id.

    The ids are hashed as decimals joined by a space; with_text adds both ids and decoded text.
    Null texts count as empty and have the end id alone.
    """
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"][: 6 if with_text else 4]
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 4][: len(names)]

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = segments(model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part, out = batch.slice(at, TEXTS_AT_ONCE), []
                for doc_id, own in zip(part["doc_id"].to_pylist(), table([t or "" for t in part["text"].to_pylist()]), strict=True):
                    ids = " ".join([*[s.ids for s in own], str(end_id)])
                    decoded = " ".join([s.text for s in own])
                    out.append((doc_id, sum(s.n for s in own) + 1, sha(ids), sha(decoded), ids, decoded)[: len(names)])
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids string, decoded string" * with_text
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)
