"""When attention changed level: daily counts cut into phases of steady use.

Counts are summed per series and day first, so a series reaches its task as one short list of days,
however many posts it has. A task then cuts all series of a batch together: for every day from the
last to the first, the cheapest way to cover the days from there on is one phase and the cheapest
way to cover what follows it.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.operators.hashtags import hashtag_daily_trend

LEAST_DAYS = 3
#: Costs this close, as a share of the larger, count as equal.
SAME = 1e-9


def cut_phases(counts: np.ndarray) -> np.ndarray:
    """For series of daily counts (one a row), where a phase that begins on a day ends, exclusive.

    Following the ends from day 0 gives the cut of least cost: squared differences from each phase's
    mean, and for each phase 2 ln(days) times half the mean squared step between neighbouring days.
    Of equal costs, fewer phases win, then the earlier end.
    """
    series, days = counts.shape
    values = counts.astype(float)
    price = math.log(days) * np.square(np.diff(values, axis=1)).mean(axis=1)
    cost = np.full((days + 1, series), np.inf)
    phases = np.full((days + 1, series), days + 1)
    ends = np.full((days + 1, series), days)
    cost[days], phases[days] = 0, 0
    for first in range(days - LEAST_DAYS, -1, -1):
        mean, spread = values[:, first].copy(), np.zeros(series)
        for end in range(first + 2, days + 1):
            value = values[:, end - 1]
            off = value - mean
            mean += off / (end - first)
            spread += off * (value - mean)
            if end - first < LEAST_DAYS or days - LEAST_DAYS < end < days:
                continue  # this phase, or what is left after it, is too short
            total, number = spread + price + cost[end], 1 + phases[end]
            new = np.isinf(cost[first])
            same = ~new & (np.abs(total - np.where(new, 0, cost[first])) <= SAME * np.maximum(total, np.where(new, 0, cost[first])))
            better = np.where(same, number < phases[first], total < cost[first])
            cost[first], phases[first], ends[first] = (np.where(better, a, b[first]) for a, b in ((total, cost), (number, phases), (end, ends)))
    return ends.T


def attention_phases(df: DataFrame, first_day: str = "2020-10-01", last_day: str = "2020-10-31") -> DataFrame:
    """Phases of steady daily counts, for all posts (series 'posts') and for each hashtag of the period.

    Days without a use count 0. Phases last three days at least and cover the period, which must have
    as many. One row per series and phase: (series, first_day, last_day, total, daily_mean).
    """
    start, days = dt.date.fromisoformat(first_day), (dt.date.fromisoformat(last_day) - dt.date.fromisoformat(first_day)).days + 1
    if days < LEAST_DAYS:
        raise ValueError(f"a period must have at least {LEAST_DAYS} days")
    inside = df.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    posts = inside.groupBy("day").agg(F.count("*").alias("n")).select(F.lit("posts").alias("series"), "day", "n")
    none = df.sparkSession.range(1).select(F.lit("posts"), F.lit(first_day).cast("date"), F.lit(0).cast("long"))
    daily = posts.union(none).union(hashtag_daily_trend(inside).select("hashtag", "day", "occurrences"))
    at = F.datediff("day", F.lit(first_day).cast("date")).alias("at")
    listed = daily.groupBy("series").agg(F.collect_list(F.struct(at, "n")).alias("uses"))  # one entry a day

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses = batch["uses"].flatten()
            counts = np.zeros((batch.num_rows, days), np.int64)
            np.add.at(counts, (pc.list_parent_indices(batch["uses"]).to_numpy(), uses.field("at").to_numpy()), uses.field("n").to_numpy())
            ends, rows = cut_phases(counts), []
            for name, own, stops in zip(batch["series"].to_pylist(), counts, ends, strict=True):
                first = 0
                while first < days:
                    end = int(stops[first])
                    total = int(own[first:end].sum())
                    rows.append((name, start + dt.timedelta(first), start + dt.timedelta(end - 1), total, total / (end - first)))
                    first = end
            kinds = {"series": pa.string(), "first_day": pa.date32(), "last_day": pa.date32(), "total": pa.int64(), "daily_mean": pa.float64()}
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds.values(), strict=True)] if rows else [pa.array([], k) for k in kinds.values()], list(kinds))

    return listed.mapInArrow(cut, "series string, first_day date, last_day date, total long, daily_mean double")
