from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import raw_rows
from postscope.functions.text import hashtag_tags
from postscope.operators import approx as A
from postscope.operators.cleaning import clean_posts
from postscope.plans import jobs


@pytest.fixture(scope="module")
def clean(spark, data_root):
    return jobs.clean_posts(spark, f"{data_root}/sf0.01")


def test_distinct_estimates_within_five_percent(clean):
    exact_users = clean.select("user_id_str").dropna().distinct().count()
    assert abs(A.approx_count_users(clean).first()[0] - exact_users) <= 0.05 * exact_users
    tags = clean.select(F.explode(hashtag_tags(F.col("hashtags"))).alias("t"))
    exact_tags = tags.distinct().count()
    assert abs(A.approx_count_hashtags(clean).first()[0] - exact_tags) <= 0.05 * exact_tags
    exact_daily = {r.day: r.n for r in clean.dropna(subset=["user_id_str"]).groupBy("day").agg(F.count_distinct("user_id_str").alias("n")).collect()}
    est = {r.day: r.users_estimate for r in A.approx_daily_distinct_users(clean).collect()}
    assert set(est) == {r.day for r in clean.select("day").distinct().collect()}
    for day, n in exact_daily.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_heavy_hitter_bounds(clean):
    tags = [r.t for r in clean.select(F.explode(hashtag_tags(F.col("hashtags"))).alias("t")).collect()]
    true = Counter(tags)
    total = len(tags)
    got = A.approx_top_hashtags(clean).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert true[r.hashtag] <= r.count_estimate <= true[r.hashtag] + 0.001 * total
    tenth = sorted(true.values(), reverse=True)[9]
    must = {t for t, c in true.items() if c > tenth + 0.002 * total}
    assert must <= {r.hashtag for r in got}


def test_quantile_ranks(clean):
    originals = clean.filter(F.col("retweeted") == F.lit(False))
    by_lang = {}
    for r in originals.select("lang", "favorite_count").collect():
        by_lang.setdefault(r.lang, []).append(r.favorite_count)
    got = {r.lang: r for r in A.approx_engagement_quantiles(clean).collect()}
    assert set(got) == set(by_lang)
    for lang, values in by_lang.items():
        values.sort()
        n = len(values)
        assert got[lang].posts == n
        for q, v in ((0.5, got[lang].p50), (0.9, got[lang].p90), (0.99, got[lang].p99)):
            lo = np.searchsorted(values, v, "left")
            hi = np.searchsorted(values, v, "right") - 1
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def _graph_posts(spark):
    # Made-up authors and mentions: a chain, a cycle, a dangling target and a loner.
    rows = [
        ("a", "hi @b and @c"), ("a", "again @b"), ("b", "@c"), ("c", "@a @a"), ("d", "@e"),
        ("e", "self @e only"), ("f", "nobody here"), ("g", "@ lone at"), ("h", "@zed,@b"),
    ]
    return clean_posts(raw_rows(spark, [{"tweet_id": str(i), "screen_name": s, "text": t} for i, (s, t) in enumerate(rows)]))


def _brute_pagerank(edges, nodes, d=0.85):
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(idx)
    out = Counter()
    for (u, _), w in edges.items():
        out[u] += w
    m = np.zeros((n, n))
    for (u, v), w in edges.items():
        m[idx[v], idx[u]] += w / out[u]
    dangling = np.array([1.0 if out[x] == 0 else 0.0 for x in sorted(nodes)])
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        s = (1 - d) / n + d * (m @ s + dangling @ s / n)
    return {x: s[idx[x]] for x in sorted(nodes)}


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}
