"""Finished results in folders that several runs share.

A result gets a new folder below its path, and a small file written last marks it as finished.
Readers take the folder that was marked first. Nothing is renamed or replaced, so this holds on
object stores too, and what a killed job leaves is never read.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = "_FINISHED"


def _locate(spark: SparkSession, path: str):
    """The file system of path, and path as it knows it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def is_folder(spark: SparkSession, path: str) -> bool:
    files, place = _locate(spark, path)
    return bool(files.exists(place) and files.getFileStatus(place).isDirectory())


def finished_folders(spark: SparkSession, pattern: str, mark: str = "_SUCCESS") -> list[str]:
    """Folders that match pattern and hold the mark of a complete write, the first written first."""
    files, place = _locate(spark, f"{pattern}/{mark}")
    found = [(status.getModificationTime(), str(status.getPath().getParent())) for status in files.globStatus(place) or []]
    return [folder for _, folder in sorted(found)]


def _finish(spark: SparkSession, folder: str, facts: dict | None) -> None:
    files, place = _locate(spark, f"{folder}/{MARK}")
    out = files.create(place, False)
    out.write(bytearray(json.dumps(facts or {}).encode()))
    out.close()


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the last complete version of the result at path, if there is one."""
    return max(finished_folders(spark, f"{path}/version=*", MARK), key=lambda folder: folder.rpartition("/")[2], default=None)


def write_version(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Have write(folder) fill a new version of the result at path, and return its folder.

    It replaces the version before for readers once it is complete. Until then, and if the write is
    killed, they get the one before. Earlier versions stay on disk for whoever still reads them.
    """
    last = current_version(spark, path)
    number = int(last.rpartition("version=")[2].partition("-")[0]) + 1 if last else 1
    folder = f"{path}/version={number:08}-{uuid.uuid4().hex[:8]}"
    write(folder)
    _finish(spark, folder, None)
    return folder


def stored_folder(spark: SparkSession, path: str, write: Callable[[str], dict | None]) -> str:
    """The finished folder below path; without one, write(folder) fills it, and what that returns is noted."""
    if not (found := finished_folders(spark, f"{path}/*", MARK)):
        folder = f"{path}/{uuid.uuid4().hex}"
        _finish(spark, folder, write(folder))
        found = finished_folders(spark, f"{path}/*", MARK)
    return found[0]


def noted_facts(spark: SparkSession, folder: str) -> dict:
    """What was noted when the folder was finished."""
    files, place = _locate(spark, f"{folder}/{MARK}")
    stream = files.open(place)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def stored_table(
    spark: SparkSession, path: str, build: Callable[[], DataFrame], write: Callable[[DataFrame, str], None] | None = None
) -> DataFrame:
    """The Parquet table stored below path, built and written first when there is none."""
    write = write or (lambda df, folder: df.write.parquet(folder))
    return spark.read.parquet(stored_folder(spark, path, lambda folder: write(build(), folder)))


def stored_model(spark: SparkSession, path: str, fit: Callable[[], object], load: Callable[[str], object]):
    """The MLlib model stored below path, fitted and saved first when there is none."""
    return load(stored_folder(spark, path, lambda folder: fit().save(folder)))


def fingerprint(spark: SparkSession, *paths: str, extra: str = "") -> str:
    """A short hash of names, sizes and modification times of the files at paths; Spark lists folders."""
    parts = [extra]
    for path in paths:
        files, place = _locate(spark, path)
        status = files.getFileStatus(place)
        if status.isDirectory():
            listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            one = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
            parts.append(f"{path}|{listed.agg(F.count('*'), F.sum(one)).first()}")
        else:
            parts.append(f"{path}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]
