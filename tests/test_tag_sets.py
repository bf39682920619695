import json
import random
from itertools import combinations

import pytest

from builders import raw_rows
from postscope.operators.tag_sets import hashtag_sets


def complete_sets(posts: list[set[str]], least: int) -> set[tuple[str, int, int]]:
    """All complete sets, by trying every set of tags."""
    tags, found = sorted(set().union(*posts)), set()
    for size in range(2, len(tags) + 1):
        for chosen in combinations(tags, size):
            having = [p for p in posts if p.issuperset(chosen)]
            if len(having) >= least and set.intersection(*having) == set(chosen):
                found.add((" ".join("#" + t for t in chosen), size, len(having)))
    return found


@pytest.mark.parametrize("seed, least", [(1, 1), (2, 2), (3, 4), (4, 7)])
def test_equals_trying_every_set(spark, seed, least):
    rng = random.Random(seed)
    posts = [set(rng.sample("aAbcdefg", rng.choice([1, 2, 3, 3, 4, 6]))) for _ in range(40)]
    posts += [set("abc")] * 15  # one list holds many of the posts
    rows = [{"hashtags": json.dumps([*p, *list(p)[:1]])} for p in posts] + [{"hashtags": "NA"}, {"hashtags": None}, {"hashtags": "[]"}]
    got = [tuple(r) for r in hashtag_sets(raw_rows(spark, rows), least).collect()]
    assert len(got) == len(set(got))
    # '[]' gives the bare tag '#', which shares no post with others.
    assert set(got) == complete_sets(posts, least)


def test_a_copied_list_is_one_set(spark):
    tags = [f"t{n:02}" for n in range(30)]
    got = hashtag_sets(raw_rows(spark, [{"hashtags": json.dumps(tags)}] * 12)).collect()
    assert [tuple(r) for r in got] == [(" ".join("#" + t for t in tags), 30, 12)]
    assert hashtag_sets(raw_rows(spark, [{"hashtags": "NA"}])).collect() == []
