"""Tests of SimHash components against plain fingerprints and all pairs."""

import random

import numpy as np
import pytest
import xxhash

from postscope.llm.simhash import find_components, link_fingerprints, simhash

ODD = [None, "", " \n", "one", "One", "two words", "TWO words", "a b c", "a b c", "a  b\tc d", "é Ü ß x", "É ü ß x", "x " * 70_000, "x " * 70_001, "a b c d e f g h"]


def plain_fingerprint(text):
    """Word by word and bit by bit."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def plain_components(rows):
    """Links between all pairs, followed until nothing changes."""
    least = {i: doc for i, (doc, _) in enumerate(rows)}
    changed = True
    while changed:
        changed = False
        for i, (_, one) in enumerate(rows):
            for j, (_, other) in enumerate(rows):
                if (one ^ other).bit_count() <= 2 and least[j] < least[i]:
                    least[i], changed = least[j], True
    return [least[i] for i in range(len(rows))]


@pytest.mark.parametrize("folder", [None, "sf0.001", "odd"])
def test_components(make_docs, docs_in, folder):
    rng = random.Random(3)
    base = [" ".join(rng.choices("abcdefghij", k=40)) for _ in range(25)]
    near = [t[:at] + "x" + t[at + 1 :] for t in base for at in (0, 10, 78)]
    docs = docs_in(folder) if folder else make_docs([(i, t, "de", "s", 1) for i, t in enumerate(ODD + base + near)])
    given = sorted((r["doc_id"], plain_fingerprint(r["text"])) for r in docs.select("doc_id", "text").collect())[:300]
    rows = sorted(find_components(docs.where(docs.doc_id <= given[-1][0])).collect())
    assert [(r["doc_id"], r["fingerprint"]) for r in rows] == [(doc, f"{bits:016x}") for doc, bits in given]
    assert [r["component_id"] for r in rows] == plain_components(given)
    assert find_components(docs.limit(0)).count() == 0


def test_links_of_a_dense_group(spark):
    """All fingerprints within two bits of one, and their neighbours: none of their links is lost."""
    rng = np.random.default_rng(1)
    centre = int(rng.integers(1 << 62))
    prints = {centre} | {centre ^ 1 << i ^ 1 << j for i in range(0, 64, 3) for j in range(64)} | {int(x) for x in rng.integers(1 << 62, size=200)}
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    table = spark.createDataFrame([(p, [((p ^ q) & (1 << 64) - 1).bit_count() for q in (5, 77)]) for p in signed], "fingerprint long, distances array<byte>")
    got = {frozenset(r) for r in link_fingerprints(table.repartition(3)).collect()}
    array = np.array(signed)
    one, other = np.nonzero(np.triu(np.bitwise_count((array[:, None] ^ array).view(np.uint64)) <= 2, 1))
    assert got == {frozenset(p) for p in zip(array[one].tolist(), array[other].tolist(), strict=True)} and len(got) > 10_000


def test_ids_may_be_null_or_repeated(make_docs):
    rows = find_components(make_docs([(None, "a b c"), (7, "a b c"), (7, "d e f"), (None, "q r s"), (9, "d e f")])).collect()
    assert sorted(((r["doc_id"] or -1, r["component_id"] or -1) for r in rows)) == [(-1, -1), (-1, 7), (7, 7), (7, 7), (9, 7)]
    assert simhash("A b C") == simhash("a b c") != simhash("a c b")
