from collections import defaultdict
from itertools import combinations

from builders import raw_rows
from postscope.operators import reposts as RP
from postscope.operators.cleaning import clean_posts


def test_cut_copies_and_orphans(spark):
    rows = [
        {"tweet_id": "2", "screen_name": "ann", "text": "one long text", "created_at": "2020-10-05 10:00:00"},
        {"tweet_id": "3", "screen_name": "ann", "text": "one long tail", "created_at": "2020-10-05 10:00:00"},
        {"tweet_id": "4", "screen_name": "bob", "text": "RT @ann: one long text", "created_at": "2020-10-05 10:00:09"},
        {"tweet_id": "5", "screen_name": "bob", "text": "RT @ann: one long…", "created_at": "2020-10-05 10:00:20"},
        {"tweet_id": "6", "screen_name": "eve", "text": "RT @ann: one long ta…", "created_at": "2020-10-05 09:59:00"},
        {"tweet_id": "7", "screen_name": "eve", "text": "RT @ann: another text"},
        {"tweet_id": "8", "screen_name": "eve", "text": "RT @Ann: one long text"},
    ]
    clean = clean_posts(raw_rows(spark, rows))
    linked = RP.link_reposts(clean)
    assert RP.count_orphans(linked) == 2
    got = {tuple(r) for r in RP.repost_cascades(clean, linked).collect()}
    assert got == {("2", "ann", 2, 1, 9, 9), ("3", "ann", 1, 1, -60, -60)}


def test_groups_match_brute_force(spark):
    # Made-up reposts: (handle, original, second).
    acts = [("a", 1, 0), ("b", 1, 300), ("a", 2, 0), ("b", 2, 10), ("c", 2, 310), ("c", 3, 5), ("b", 3, 0), ("d", 1, 0), ("d", 9, 0), ("a", 9, 301)]
    acts += [("x", 5, 50), ("y", 5, 60), ("x", 6, 50), ("y", 6, 60), ("y", 6, 60), ("z", 5, 55)]
    linked = spark.createDataFrame([("t", h, s, "who", str(p)) for h, p, s in acts], "tweet_id string, screen_name string, seconds long, author string, original_id string")
    shared = defaultdict(set)
    for (h, p, s), (g, q, t) in combinations(acts, 2):
        if h != g and p == q and abs(s - t) <= 300:
            shared[frozenset((h, g))].add(p)
    links = {pair: posts for pair, posts in shared.items() if len(posts) >= 2}
    group = {h: {h} for pair in links for h in pair}
    for pair in links:
        one, other = (group[h] for h in pair)
        for h in one | other:
            group[h] = one | other
    want = {
        (h, min(g), len(g), sum(h in pair for pair in links), len(set().union(*(posts for pair, posts in links.items() if h in pair))))
        for h, g in group.items()
    }
    assert {tuple(r) for r in RP.coordinated_reposters(linked).collect()} == want
    assert RP.coordinated_reposters(linked.limit(0)).count() == 0
