"""Encoding texts word by word, where a tokenizer never joins characters across words.

Most words come again and again. Each distinct one is encoded once, kept in a table, and the
results are joined back by position. A text with a word that cannot stand alone, as after a double
space, is encoded whole.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable
from functools import cache
from typing import Generic, TypeVar

T = TypeVar("T")
#: Entries a worker keeps; rarer words beyond them are encoded anew in each batch of texts.
MOST_ENTRIES = 400_000
BYTE_PAIR_ENTRIES = 150_000  # fewer, as packing runs beside what earlier stages still hold


class ChunkTable(Generic[T]):
    """What each distinct word encodes to: None where it cannot stand alone."""

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list[T | None]], whole: Callable[[str], list[T]], most_entries: int = MOST_ENTRIES):
        self.split, self.encode, self.whole, self.table, self.most_entries = split, encode, whole, {}, most_entries

    def __call__(self, texts: list[str]) -> list[list[T]]:
        """The encoded parts of each text, in order."""
        chunks = [self.split(text) for text in texts]
        new = [c for c in set().union(*chunks) if c not in self.table]
        found = dict(zip(new, self.encode(new), strict=True))
        if len(self.table) + len(new) <= self.most_entries:
            self.table.update(found)
            found = self.table
        elif found:
            found = {c: self.table[c] if c in self.table else found[c] for c in set().union(*chunks)}
        else:
            found = self.table
        parts = [list(map(found.__getitem__, own)) for own in chunks]
        return [self.whole(text) if None in own else own for text, own in zip(texts, parts, strict=True)]


#: How byte-level BPE cuts a text before it merges bytes.
BYTE_PAIR_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


END_OF_TEXT = "<|endoftext|>"


@cache
def byte_pair_ids(ranks_path: str) -> ChunkTable[bytes]:
    """A table to the ids of a byte-level BPE vocabulary, as little-endian unsigned 32-bit numbers.

    The file has a token in base64 and its id on each line. The end-of-text mark has the id after
    the last, also where a text holds its string. A single space between two characters that are no white space begins a word.
    """
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte pairs", pat_str=BYTE_PAIR_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})

    def ids(text: str) -> bytes:
        return array("I", encoding.encode(text, allowed_special="all")).tobytes()

    def split(text: str) -> list[str]:
        words = text.split(" ")
        words[0] = " " + words[0]  # marks the one word without a space before it
        return words

    def encode(words: list[str]) -> list[bytes | None]:
        alone = lambda w: END_OF_TEXT not in w
        return [ids(w[1:]) if w[:1] == " " and w[1:] == w.strip() and alone(w) else ids(" " + w) if w and w == w.strip() and alone(w) else None for w in words]

    return ChunkTable(split, encode, lambda text: [ids(text)], BYTE_PAIR_ENTRIES)
