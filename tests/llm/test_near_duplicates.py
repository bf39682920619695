import random
from collections import defaultdict

import pytest

from postscope.llm.near_duplicates import choose_bands, find_classes


def expected(rows, threshold=0.8):
    """All pairs by brute force: number of links and class by id."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root, links = {i: i for i in sets}, defaultdict(int)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    where = defaultdict(list)
    for i, grams in sets.items():
        for g in grams:
            where[g].append(i)
    for i, grams in sets.items():
        common = defaultdict(int)
        for g in grams:
            for j in where[g]:
                common[j] += 1
        for j, n in common.items():
            if j > i and n >= threshold * (len(grams) + len(sets[j]) - n) - 1e-9:
                links[i] += 1
                links[j] += 1
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (find(i), links[i]) for i in sets}


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999)
    assert bands * rows <= 144 and 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_large_groups_and_odd_texts(make_docs, monkeypatch):
    monkeypatch.setattr("postscope.llm.near_duplicates.BLOCK", 16)
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    base = [word() for _ in range(150)]
    texts = [None, "", "  ", "one", "one", "two words", "x " * 50_000, "é ü"]
    texts += [" ".join(w if rng.random() > 0.01 else word() for w in base) for _ in range(120)]  # near copies of each other
    texts += [" ".join(base)] * 40 + [" ".join([*base[:40], *[word() for _ in range(60)]]) for _ in range(30)]  # copies; texts with a shared passage
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in find_classes(make_docs(rows).selectExpr("*", "1 band", "2 bucket", "3 copies")).collect()}
    want = expected(rows)
    assert {i: c for i, (c, _) in got.items()} == {i: c for i, (c, _) in want.items()}
    assert sum(n for _, n in got.values()) >= 0.995 * sum(n for _, n in want.values())
    assert all(got[i][1] <= want[i][1] for i in want)
    assert find_classes(make_docs(rows).limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_document(docs_in, folder):
    docs = docs_in(folder).dropDuplicates(["doc_id"])
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in find_classes(docs).collect()}
    want = expected([(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()])
    missed = sum(got[i] != want[i] for i in want)
    assert len(got) == len(want) and missed <= 2  # recall is high, not complete
