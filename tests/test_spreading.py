import random

import numpy as np
import pytest

from builders import raw_rows
from postscope.operators.leanings import account_leanings, repost_links, share_across


def solved(links: dict[tuple, float], known: dict) -> dict:
    """The same equations as one dense system."""
    nodes = sorted({n for pair in links for n in pair} - set(known))
    at, left, right = {n: i for i, n in enumerate(nodes)}, np.eye(len(nodes)), np.full(len(nodes), 0.075)
    for n in nodes:
        near = {(set(pair) - {n}).pop(): w for pair, w in links.items() if n in pair}
        for other, w in near.items():
            share = 0.85 * w / sum(near.values())
            if other in known:
                right[at[n]] += share * known[other]
            else:
                left[at[n], at[other]] -= share
    return dict(zip(nodes, np.linalg.solve(left, right), strict=True)) if nodes else {}


def test_leanings_follow_tags_and_reposts(spark):
    rows = [
        {"tweet_id": "1", "screen_name": "ann", "hashtags": '["voteblue"]'},
        {"tweet_id": "2", "screen_name": "bob", "hashtags": '["VOTERED", "votered"]'},
        {"tweet_id": "3", "screen_name": "bob", "hashtags": '["VoteBlue", "VoteRed"]'},
        {"tweet_id": "4", "screen_name": "cat", "text": "RT @ann: hello", "retweeted": True, "hashtags": '["VoteRed"]'},
        {"tweet_id": "5", "screen_name": "cat", "text": "RT @ann: again", "retweeted": True},
        {"tweet_id": "6", "screen_name": "cat", "text": "RT @bob: hello", "retweeted": True},
        {"tweet_id": "7", "screen_name": "dan", "text": "RT @eve: hello", "retweeted": True},
        {"tweet_id": "8", "screen_name": "fay", "text": "RT @fay: me", "retweeted": True, "hashtags": None},
        {"tweet_id": "9", "screen_name": "bob", "text": "RT @ann: look", "retweeted": True},
    ]
    clean = raw_rows(spark, rows * 2)  # repeated rows change nothing
    links = repost_links(clean)
    got = account_leanings(clean, links)
    cat = 0.075 + 0.85 * (2 * 0 + 2 / 3) / 3
    expected = {"ann": (True, 0.0), "bob": (True, 2 / 3), "cat": (False, cat), "dan": (False, 0.5), "eve": (False, 0.5), "fay": (False, 0.5)}
    assert {r.handle: r.seed for r in got.collect()} == {h: seed for h, (seed, _) in expected.items()}
    assert {r.handle: r.score for r in got.collect()} == pytest.approx({h: score for h, (_, score) in expected.items()}, abs=1e-8)
    assert share_across(links, got) == pytest.approx(2 / 5)  # bob and ann, cat and bob
