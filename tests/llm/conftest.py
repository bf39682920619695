import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture
def make_docs(spark):
    """Documents from (doc_id, text) or longer tuples of the columns in order."""

    def make(rows, extra=""):
        return spark.createDataFrame([(*r, *[None] * (5 - len(r))) for r in rows], "doc_id long, text string, lang string, source string, n_chars long" + extra)

    return make


@pytest.fixture
def docs_in(spark, data_root):
    return lambda folder: spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
