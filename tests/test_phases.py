import datetime as dt
import json
import math

import numpy as np
import pytest

from builders import raw_rows
from postscope.operators.cleaning import clean_posts
from postscope.operators.phases import attention_phases, cut_phases


def all_cuts(days: int):
    """The ends of phases in every cut into phases of three days at least."""
    if days == 0:
        yield ()
    for size in range(3, days + 1):
        for rest in all_cuts(days - size):
            yield (size, *(size + end for end in rest))


def best_cut(counts: list[int]) -> tuple[int, ...]:
    days = len(counts)
    step = np.mean(np.square(np.diff(counts))) / 2

    def cost(ends):
        parts = [counts[a:b] for a, b in zip((0, *ends), ends)]
        return sum(float(np.sum(np.square(np.array(p) - np.mean(p)))) for p in parts) + 2 * math.log(days) * step * len(ends)

    costs = {ends: cost(ends) for ends in all_cuts(days)}
    least = min(costs.values())
    return min((ends for ends, c in costs.items() if math.isclose(c, least, rel_tol=1e-9, abs_tol=1e-12)), key=lambda ends: (len(ends), ends))


@pytest.mark.parametrize("days", [3, 5, 8, 14])
def test_equals_trying_every_cut(days):
    rng = np.random.default_rng(days)
    series = rng.integers(0, 4, (60, days))
    series[20:40, days // 2 :] += 9
    series[40:50] = rng.integers(0, 2, (10, days)) * 10**9
    series[50] = 5
    series[51] = [0, 1] * (days // 2) + [0] * (days % 2)
    for counts, stops in zip(series, cut_phases(series), strict=True):
        ends = [int(stops[0])]
        while ends[-1] < days:
            ends.append(int(stops[ends[-1]]))
        assert tuple(ends) == best_cut(counts.tolist()), counts


def test_phases_of_posts_and_tags(spark):
    rows = []
    for day in range(1, 11):
        for n in range(20 if day > 5 else 2):
            tags = json.dumps(["Vote"]) if day > 5 else "NA"
            rows.append({"created_at": f"2020-10-{day:02} 10:00:00", "hashtags": tags, "place_name": "Town, XX", "source_file": f"posts_oct_{day}_p.csv"})
    got = {tuple(r) for r in attention_phases(clean_posts(raw_rows(spark, rows)), "2020-10-01", "2020-10-10").collect()}
    day = lambda n: dt.date(2020, 10, n)
    assert got == {
        ("posts", day(1), day(5), 10, 2.0), ("posts", day(6), day(10), 100, 20.0),
        ("#Vote", day(1), day(5), 0, 0.0), ("#Vote", day(6), day(10), 100, 20.0),
    }
    with pytest.raises(ValueError):
        attention_phases(clean_posts(raw_rows(spark, rows)), "2020-10-01", "2020-10-02")
