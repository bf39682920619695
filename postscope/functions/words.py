"""Looking words up in a dictionary from within an expression, without a join."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_lookup(values: Mapping[str, Mapping[str, str]], fields: str) -> Callable[[Column], Column]:
    """A function from a word's column to its struct of values, null for other words.

    The dictionary becomes one constant of the plan: small maps by hash of the word, so a lookup
    takes the same time whatever the number of words, and rows stay where they are. fields lists
    the names and types of the values, which are given as text.
    """
    n = max(1, len(values))
    buckets: list[dict] = [{} for _ in range(n)]
    for word, value in values.items():
        buckets[zlib.crc32(word.encode()) % n][word] = value
    table = F.from_json(F.lit(json.dumps(buckets)), f"array<map<string,struct<{fields}>>>")
    return lambda word: F.try_element_at(F.get(table, F.pmod(F.crc32(word), F.lit(n)).cast("int")), word)
