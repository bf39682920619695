import random
from collections import Counter

import pytest

from postscope.operators.phrases import join_phrases, phrase_counts


def joined_in_memory(rows: list[list[str]], least: int, lift: float) -> list[list[str]]:
    counts = Counter(t for row in rows for t in row)
    total = sum(counts.values())
    while True:
        pairs = Counter(pair for row in rows for pair in zip(row, row[1:]))
        good = {p for p, n in pairs.items() if n >= least and n * total >= lift * counts[p[0]] * counts[p[1]]}
        if not good:
            return rows
        after = []
        for row in rows:
            out, i = [], 0
            while i < len(row):
                taken = tuple(row[i : i + 2]) in good
                out.append(" ".join(row[i : i + 1 + taken]))
                i += 1 + taken
            after.append(out)
        rows = after
        for token, n in Counter(t for row in rows for t in row if " " in t).items():
            counts.setdefault(token, n)


@pytest.mark.parametrize("seed, least, lift", [(1, 10, 10), (2, 3, 2), (3, 2, 1)])
def test_equals_joining_in_memory(spark, seed, least, lift):
    rng = random.Random(seed)
    parts = [["new", "york", "city"], ["new", "york"], ["ha", "ha", "ha", "ha", "ha"], ["vote", "by", "mail", "now"], *[[w] for w in "abcdefghijklmnopqrstuvwxyz" * 2]]
    rows = [[w for _ in range(rng.randrange(9)) for w in rng.choice(parts)] for _ in range(400)]
    corpus = spark.createDataFrame([(str(i), row) for i, row in enumerate(rows)], "tweet_id string, filtered_tokens array<string>")
    got = join_phrases(corpus, least, lift)
    expected = joined_in_memory(rows, least, lift)
    assert {int(r.tweet_id): r.filtered_tokens for r in got.collect()} == dict(enumerate(expected))
    phrases = Counter(t for row in expected for t in row if " " in t)
    assert phrases
    posts = Counter(t for row in expected for t in set(row))
    assert {tuple(r) for r in phrase_counts(got).collect()} == {(p, p.count(" ") + 1, n, posts[p]) for p, n in phrases.items()}


def test_no_posts_have_no_phrases(spark):
    corpus = spark.createDataFrame([], "tweet_id string, filtered_tokens array<string>")
    assert phrase_counts(join_phrases(corpus)).collect() == []
