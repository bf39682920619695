import base64
import gzip
import hashlib
import os

import pytest

from postscope.llm.queries import archived_pages
from postscope.llm.warc import read_archives, read_records, write_archives


def expected(rows, least=0):
    first, out = {}, []
    for page_id, html in sorted(((i, h or "") for i, h in rows), key=lambda r: (r[0] is None, r[0] or 0)):
        data = html.encode()
        is_new = len(data) < least or data not in first
        first.setdefault(data, page_id)
        out.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if is_new else "revisit", None if is_new else first[data]))
    return sorted(out, key=str)


ROWS = [(5, "a"), (3, "a"), (9, "a"), (1, None), (2, ""), (7, "é\r\n\r\nx\0"), (8, "b" * 300_000), (8, "b" * 300_000), (None, "last"), (None, "a"), (-4, "WARC/1.1\r\n\r\n")]


@pytest.mark.parametrize("least", [0, 2])
def test_round_trip(spark, scratch, least):
    pages = spark.createDataFrame([(i, "http://x.y/ a\n" if i else None, h, 1, 2) for i, h in ROWS], "page_id long, url string, html string, key int, first int")
    manifest = write_archives(pages, f"{scratch}/one", least, most_bytes=200)
    assert manifest.count() > 2 and {r["file"] for r in manifest.collect()} == {f for f in os.listdir(f"{scratch}/one") if f.endswith(".gz")}
    assert sorted(map(tuple, read_archives(spark, f"{scratch}/one").collect()), key=str) == expected(ROWS, least)
    again = write_archives(pages.orderBy("html").repartition(3), f"{scratch}/two", least, most_bytes=200)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, manifest.collect()))
    payloads = []
    for name in sorted(r["file"] for r in manifest.collect()):
        with gzip.open(f"{scratch}/one/{name}") as stream:
            payloads += [b.partition(b"\r\n\r\n")[2] for f, b in read_records(stream) if f["warc-type"] == "response"]
    assert {h.encode() for _, h in ROWS if h} <= set(payloads)


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert write_archives(pages, f"{scratch}/none").count() == 0 and read_archives(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_page(spark, data_root, folder):
    rows = [(r["page_id"], r["html"]) for r in spark.read.parquet(f"{data_root}/{folder}/pages.parquet").collect()]
    assert sorted(map(tuple, archived_pages(spark, f"{data_root}/{folder}").collect()), key=str) == expected(rows)
