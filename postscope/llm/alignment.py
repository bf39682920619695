"""Aligning two tokenizers: which of their tokens end at the same byte of a text.

Equal texts are gathered first, and each distinct one is tokenized and aligned once. How often two
ids are linked in the corpus is summed over distinct texts, weighted by their copies, and measures
are joined back to the documents.

Of two tokens that end at the same byte, one is the end of the other, whatever the text. So the
pairs of ids that can ever be linked follow from the two vocabularies alone. They are numbered, and
a count for each, a few hundred thousand numbers at any size of corpus, is small enough for every task.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.llm.chunks import BYTE_PAIR_PATTERN, ChunkTable
from postscope.workspace import fresh_dir

MARK = "▁"
TEXTS_AT_ONCE = 500
#: Distinct words a worker keeps with their alignment.
MOST_WORDS = 150_000


class Aligned(NamedTuple):
    """Groups as text (a1,a2|b1;a3|b2), how many tokens they have, and the numbers of linked pairs."""

    groups: str
    n_a: int
    n_b: int
    links: bytes


class Vocabularies:
    """Two tokenizers over the same bytes: byte-pair ranks (A) and a SentencePiece model (B)."""

    def __init__(self, ranks_path: str, model_path: str):
        import sentencepiece
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines)}
        self.byte_pairs = tiktoken.Encoding("byte pairs", pat_str=BYTE_PAIR_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.a_bytes = {number: token for token, number in ranks.items()}
        self.b_bytes = [self._piece_bytes(i) for i in range(self.model.vocab_size())]
        pairs = set()
        b_ids = defaultdict(list)
        for b, token in enumerate(self.b_bytes):
            b_ids[token].append(b)
            pairs.update((ranks[token[i:]], b) for i in range(len(token)) if token[i:] in ranks)
        for token, a in ranks.items():
            pairs.update((a, b) for i in range(len(token)) for b in b_ids.get(token[i:], ()))
        self.pairs = sorted(pairs)
        self.number = {pair: i for i, pair in enumerate(self.pairs)}

    def _piece_bytes(self, i: int) -> bytes:
        if self.model.is_control(i) or self.model.is_unknown(i):
            return b""
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(MARK, " ").encode()

    def align(self, text: str, b_ids: list[int] | None = None) -> Aligned | None:
        """The alignment of a space and the text; None where the tokens' bytes aren't those of the text."""
        whole = (" " + text).encode("utf-8", "surrogatepass")
        a_ids = self.byte_pairs.encode_ordinary(" " + text)
        b_ids = self.model.encode(text, num_threads=1) if b_ids is None else b_ids
        a_tokens, b_tokens = [self.a_bytes[i] for i in a_ids], [self.b_bytes[i] for i in b_ids]
        if b"".join(a_tokens) != whole or b"".join(b_tokens) != whole:
            return None
        groups, links = [], []
        a_from = b_from = b_to = a_end = b_end = 0
        for a_to, token in enumerate(a_tokens, 1):
            a_end += len(token)
            while b_end < a_end:
                b_end += len(b_tokens[b_to])
                b_to += 1
            if a_end == b_end:
                groups.append(f"{','.join(map(str, a_ids[a_from:a_to]))}|{','.join(map(str, b_ids[b_from:b_to]))}")
                links.append(self.number[a_ids[a_to - 1], b_ids[b_to - 1]])
                a_from, b_from = a_to, b_to
        return Aligned(";".join(groups), len(a_ids), len(b_ids), array("I", links).tobytes())


@cache
def vocabularies(ranks_path: str, model_path: str) -> Vocabularies:
    return Vocabularies(ranks_path, model_path)


@cache
def _aligner(ranks_path: str, model_path: str) -> ChunkTable[Aligned]:
    """A table to the alignment of words that follow a single space; other texts are aligned whole."""
    from postscope.llm.pieces import splits_at_marks

    own, by_word = vocabularies(ranks_path, model_path), splits_at_marks(model_path)

    def encode(words: list[str]) -> list[Aligned | None]:
        alone = [w if by_word and w and w == w.strip() and MARK not in w else None for w in words]
        found = iter(own.model.encode([w for w in alone if w is not None], num_threads=1))
        return [None if w is None else own.align(w, next(found)) for w in alone]

    def whole(text: str) -> list[Aligned]:
        aligned = own.align(text) if text else None
        return [aligned] if aligned else []

    return ChunkTable(lambda text: text.split(" "), encode, whole, MOST_WORDS)


MEASURES = "n_a long, n_b long, n_groups long, groups_sha256 string"


def _align_texts(texts: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """text_key, copies, the measures of the text alone, and the numbers of its links, for distinct texts."""

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _aligner(ranks_path, model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part, out = batch.slice(at, TEXTS_AT_ONCE), []
                for words in table(part["text"].to_pylist()):
                    links = b"".join([w.links for w in words])
                    digest = hashlib.sha256(";".join([w.groups for w in words]).encode()).hexdigest() if words else ""
                    out.append((sum(w.n_a for w in words), sum(w.n_b for w in words), len(links) // 4, digest, links))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part["text_key"], part["copies"], *columns], ["text_key", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    return texts.mapInArrow(align, f"text_key binary, copies long, {MEASURES}, links binary")


def _links(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some rows at a time, with their links in one array and the number of each row's."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            links = part["links"].to_pylist()
            yield part, np.frombuffer(b"".join(links), "<u4"), np.array([len(x) // 4 for x in links])


def _count_pairs(aligned: DataFrame, pairs: int) -> np.ndarray:
    """How many links of the corpus hold each pair, by the pair's number."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(pairs, np.int64)
        for part, links, sizes in _links(batches):
            np.add.at(total, links, np.repeat(part["copies"].to_numpy(), sizes))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["pair", "n"])

    found = aligned.select("copies", "links").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(pairs, np.int64)
    total[found["pair"].to_numpy()] = found["n"].to_numpy()
    return total


def align_tokenizers(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """How the tokens of two tokenizers meet in each document, one row per document.

    Both tokenize a space and the text; strings of special tokens are ordinary text. The bytes where
    both end a token cut the tokens into n_groups groups, and the last tokens of each are linked.
    n_best links are those most frequent in the corpus for their SentencePiece id, ties included;
    count_sum adds up how often the corpus links each link's pair. Texts that are null or empty, or
    that a tokenizer does not give back byte by byte, have no tokens: zeros and an empty digest.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "alignment")
    plain = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    key = F.unhex(F.md5("text")).alias("text_key")
    texts = plain.groupBy("text").agg(F.count("*").alias("copies")).select(key, "copies", "text")
    _align_texts(texts, ranks_path, model_path).write.parquet(f"{folder}/texts")
    aligned = spark.read.parquet(f"{folder}/texts")

    pairs = vocabularies(ranks_path, model_path).pairs
    counts, b_ids = _count_pairs(aligned, len(pairs)), np.array([b for _, b in pairs])
    highest = np.zeros(b_ids.max() + 1, np.int64)
    np.maximum.at(highest, b_ids, counts)
    best = counts == highest[b_ids]

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, links, sizes in _links(batches):
            ends = np.cumsum(sizes)
            within = [np.r_[0, np.cumsum(x[links], dtype=np.int64)] for x in (best, counts)]
            sums = [pa.array(x[ends] - x[ends - sizes]) for x in within]
            columns = [part[c] for c in ("text_key", "n_a", "n_b", "n_groups", "n_groups", "groups_sha256")]
            yield pa.RecordBatch.from_arrays([*columns, *sums], ["text_key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"])

    measured = aligned.drop("copies").mapInArrow(measure, "text_key binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return plain.select("doc_id", key).join(measured.hint("rebalance"), "text_key").select("doc_id", *names)
