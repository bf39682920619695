"""Many keyword searches in one pass over the posts.

A scan per keyword reads the posts thousands of times. Here each task compares a text with all
watched keywords at once, by an automaton that reads every character once, and counts its own rows
before anything is shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.operators.cleaning import CLEAN_CTE

#: Keywords that one automaton holds, some 100 MB in a task; a longer list takes several passes.
KEYWORDS_AT_ONCE = 200_000
#: Counts a task gathers before it hands them on.
COUNTS_AT_ONCE = 500_000
COUNTS = "keyword string, day date, posts long"


def _count_in(listed: Broadcast):
    """A function from batches of (day, text) to counts of the texts that contain each listed keyword."""

    def batch_of(counts: Counter) -> pa.RecordBatch:
        words, days = zip(*counts, strict=True) if counts else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(days, pa.date32()), pa.array(counts.values(), pa.int64())], ["keyword", "day", "posts"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        found = ahocorasick.Automaton()
        for word in listed.value:
            found.add_word(word, word)
        if not len(found):
            return
        found.make_automaton()
        counts: Counter = Counter()
        for batch in batches:
            for day, text in zip(batch["day"].to_pylist(), batch["text"], strict=True):
                counts.update((word, day) for word in {word for _, word in found.iter(text.as_py())})
                if len(counts) >= COUNTS_AT_ONCE:
                    yield batch_of(counts)
                    counts.clear()
        yield batch_of(counts)

    return count


def watch_keywords(df: DataFrame, keywords: DataFrame, at_once: int = KEYWORDS_AT_ONCE) -> DataFrame:
    """For each keyword and day, the posts whose text contains the keyword: (keyword, day, posts).

    keywords has a column keyword; repeated ones count once, null and empty ones are left out. A
    keyword matches as it is written, also inside a longer word, and once in a text. Keywords without
    a post on a day have no row for it. Posts without a text match nothing.
    """
    context = df.sparkSession.sparkContext
    words = keywords.select("keyword").where("keyword <> ''").distinct()
    blocks = max(1, -(-words.count() // at_once))
    parts = []
    for block in range(blocks):
        own = words.where(F.pmod(F.xxhash64("keyword"), F.lit(blocks)) == block)
        listed = context.broadcast([row.keyword for row in own.toLocalIterator()])  # about at_once of them
        parts.append(df.where("text is not null").select("day", "text").mapInArrow(_count_in(listed), COUNTS))
    return reduce(DataFrame.union, parts).groupBy("keyword", "day").agg(F.sum("posts").alias("posts"))


WATCH_KEYWORDS_SQL = CLEAN_CTE + (
    "SELECT entry AS keyword, day, count(*)::BIGINT AS posts FROM clean JOIN lexicon_full ON contains(text, entry) GROUP BY ALL"
)
