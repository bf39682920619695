"""Tests of tokenizer alignment against the libraries' own offsets and plain counting."""

import hashlib
import os
from collections import Counter

import pytest

from postscope.llm.alignment import align_tokenizers

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
RANKS, MODEL = f"{TOKENIZERS}/byte_bpe_50k.tiktoken", f"{TOKENIZERS}/piece_bpe_32k.model"
ODD = [
    None, "", " ", "a", "  two  spaces ", "\n\n a\t\tb \n", "word", "word", "word word", "▁▁ marked▁word", "é ü ß \U0001f600 中文 字", "<|endoftext|> </s> <s> <0x41>", "don't it's x y\x1cz",
    "ab " * 3_000, " lead", "trail ", "a\n b", "a b  c", "\x00\x01", "1234567890 12 3.5", "ﬁ Å Å", "unbelievable tokenization", "a" * 5000,
]


def byte_of_character():
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


def plain_alignment(texts):
    """Tokens of both libraries, their ends, and links counted over all texts."""
    import sentencepiece
    from tokenizers import Tokenizer

    byte_pairs, model = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    byte_pairs.encode_special_tokens = True
    to_byte, found, counts = byte_of_character(), [], Counter()
    for text in texts:
        one = byte_pairs.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(to_byte[c] for c in t)) for i, t in zip(one.ids, one.tokens, strict=True)]
        pieces = [(i, model.id_to_piece(i)) for i in model.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a = b = []
        groups, links = [([], [])], []
        a, b, at_a, at_b = [*a], [*b], 0, 0
        while a or b:
            if at_a <= at_b:
                number, token = a.pop(0)
                at_a += len(token)
                groups[-1][0].append(number)
            else:
                number, token = b.pop(0)
                at_b += len(token)
                groups[-1][1].append(number)
            if at_a == at_b:
                links.append((groups[-1][0][-1], groups[-1][1][-1]))
                groups.append(([], []))
        counts.update(links)
        found.append((groups[:-1], links))
    best = {b: max(n for (_, other), n in counts.items() if other == b) for b in {b for _, b in counts}}
    for groups, links in found:
        text = ";".join(f"{','.join(map(str, one))}|{','.join(map(str, other))}" for one, other in groups)
        yield (
            sum(len(one) for one, _ in groups), sum(len(other) for _, other in groups), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
            sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if groups else "",
        )


@pytest.mark.parametrize("folder", [None, "sf0.001", "odd"])
def test_alignment(make_docs, docs_in, folder):
    docs = docs_in(folder).limit(300) if folder else make_docs([(i, t) for i, t in enumerate(ODD)]).selectExpr("*", "1 copies", "2 links", "3 text_key")
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    want = [(doc, *measures) for (doc, _), measures in zip(rows, plain_alignment([t for _, t in rows]), strict=True)]
    assert sorted(map(tuple, align_tokenizers(docs, RANKS, MODEL).collect())) == sorted(want)


def test_empty_table(make_docs):
    assert align_tokenizers(make_docs([(1, "a")]).limit(0), RANKS, MODEL).count() == 0
    assert align_tokenizers(make_docs([(None, None)]), RANKS, MODEL).collect()[0][1:] == (0, 0, 0, 0, 0, 0, "")
