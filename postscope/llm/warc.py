"""Writing pages as WARC archives, and reading them back.

Records are sorted into ranges of page id. Each range is written by one task as files that roll
over at a compressed size; headers and digests are made anew from the payload. A payload that an
earlier page has already is not stored again but recorded as a revisit of that page. A file is
written under a temporary name and then renamed; the manifest, written last, lists the finished
files, and readers open only these. The same pages always give the same files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscope.llm.ranges import default_ranges, range_cuts, with_range
from postscope.workspace import fresh_dir

DATE = "2000-01-01T00:00:00Z"  # the records' date unless the caller has one
LAST = (1 << 63) - 1  # stands for a null id, which comes last
MANIFEST = "file string, records long, bytes long, sha1 string"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
RECORDS_AT_ONCE = 500


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int) -> str:
    return "<urn:page:>" if page_id == LAST else f"<urn:page:{page_id}>"


def page_record(page_id: int, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """A response record, or a revisit of page `first` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    fields = [("WARC-Type", "response" if first is None else "revisit"), ("WARC-Record-ID", record_id(page_id)), ("WARC-Date", date)]
    if url:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if first is not None:
        fields += [("WARC-Refers-To", record_id(first)), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("WARC-Payload-Digest", f"sha1:{digest(payload)}"), ("WARC-Block-Digest", f"sha1:{digest(block)}")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


class RollingFiles:
    """Files of compressed records in a folder, each finished at the first record that fills it."""

    def __init__(self, folder: str, name: str, most_bytes: int):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.name, self.most_bytes, self.number, self.out, self.done = name, most_bytes, 0, None, []

    def add(self, record: bytes) -> None:
        if self.out is None:
            self.number += 1
            self.temporary = f"{self.folder}/.{self.name}-{self.number:05d}-{uuid.uuid4().hex}"
            self.out, self.records, self.bytes, self.sha1 = self.files.open_output_stream(self.temporary), 0, 0, hashlib.sha1()
        member = gzip.compress(record, 6, mtime=0)
        self.out.write(member)
        self.sha1.update(member)
        self.records, self.bytes = self.records + 1, self.bytes + len(member)
        if self.bytes >= self.most_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            final = f"{self.name}-{self.number:05d}.warc.gz"
            self.files.move(self.temporary, f"{self.folder}/{final}")
            self.done.append({"file": final, "records": self.records, "bytes": self.bytes, "sha1": self.sha1.hexdigest()})
            self.out = None


def _with_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Payload rows, and before each that repeats another's payload a row that names the first page.

    Only ids and digests are shuffled to find these.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.coalesce("page_id", F.lit(LAST)).alias("page_id"), "url", payload.alias("payload")).withColumn("key", F.unhex(F.sha1("payload")))
    keys = rows.where(F.octet_length("payload") >= least_bytes).select("page_id", "key")
    first = keys.groupBy("key").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n").hint("rebalance")
    again = keys.join(first, "key").where("page_id > first").distinct()
    return rows.select("*", F.lit(None).cast("long").alias("first")).unionByName(again, allowMissingColumns=True)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, most_bytes: int = 64 << 20, date: str = DATE) -> DataFrame:
    """Writes a record for each page into folder and returns its manifest.

    Of pages with equal payloads of at least least_bytes, the one with the smallest id is a
    response and the others revisit it; of rows that also share the id, one is the response. Null
    payloads are empty, null ids come last, and a null URL is left out. An empty table writes an
    empty manifest.
    """
    spark = pages.sparkSession
    where, path = fs.FileSystem.from_uri(folder)
    where.create_dir(path, recursive=True)
    rows = _with_revisits(pages, least_bytes)
    cuts = range_cuts(pages, "page_id", default_ranges(pages))
    ranged = with_range(rows, "page_id", cuts, "range").repartitionById(len(cuts) + 1, F.col("range"))
    ordered = ranged.sortWithinPartitions("page_id", "key", F.col("payload").isNotNull(), "url")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, seen, first = None, None, None
        for batch in batches:
            for at in range(0, batch.num_rows, RECORDS_AT_ONCE):
                for row in batch.slice(at, RECORDS_AT_ONCE).to_pylist():
                    files = files or RollingFiles(folder, f"pages-{row['range']:05d}", most_bytes)
                    if row["payload"] is None:
                        seen, first = (row["page_id"], row["key"]), row["first"]
                        continue
                    if seen != (row["page_id"], row["key"]):
                        seen, first = (row["page_id"], row["key"]), None
                    files.add(page_record(row["page_id"], row["url"], row["payload"], first, date))
                    if first is None and len(row["payload"]) >= least_bytes:
                        first = row["page_id"]  # for further rows of the same page
        if files:
            files.close()
            yield pa.RecordBatch.from_pylist(files.done, pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha1", pa.string())]))

    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by name in lower case, and block of each record of an uncompressed stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError("not the beginning of a WARC record")
        fields = {}
        while (line := stream.readline().strip()) != b"":
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a WARC record ends early")
        yield fields, block


def _page(field: str | None) -> int | None:
    number = field.removeprefix("<urn:page:").removesuffix(">") if field else ""
    return int(number) if number else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of each record of a manifest's files.

    The digests of responses are checked against their payloads. Files are read record by record.
    """
    manifest = spark.read.parquet(f"{folder}/manifest").select("file")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        for name in (f for batch in batches for f in batch["file"].to_pylist()):
            rows: list[tuple] = []
            with files.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for fields, block in read_records(stream):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)[1])
                    own, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
                    if kind == "response" and (len(payload) != size or digest(payload) != own):
                        raise ValueError(f"a payload in {name} differs from its digest")
                    rows.append((_page(fields["warc-record-id"]), size, own, kind, _page(fields.get("warc-refers-to"))))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    files = max(1, manifest.count())
    return manifest.repartition(files).mapInArrow(read, RECORD)


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Writes pages to a new folder in the shared one and reads the records back."""
    folder = fresh_dir(pages.sparkSession, "warc")
    write_archives(pages, folder, least_bytes)
    return read_archives(pages.sparkSession, folder)
