"""Folders and single files on any file system that Spark reads (Hadoop's file-system API)."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from shiftlake.session import checkpoint_root


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def file_exists(spark: SparkSession, path: str) -> bool:
    system, place = _located(spark, path)
    return system.exists(place)


def list_folder(spark: SparkSession, folder: str) -> Iterator[tuple[str, bool]]:
    """(name, is a folder) of everything directly in ``folder``, read bit by bit; a missing folder is empty."""
    system, place = _located(spark, folder)
    if system.exists(place):
        found = system.listStatusIterator(place)
        while found.hasNext():
            status = found.next()
            yield status.getPath().getName(), status.isDirectory()


# Names that the driver holds at once while it lists a folder.
LISTED_AT_ONCE = 100_000


def folder_listing(spark: SparkSession, folder: str) -> DataFrame:
    """(name, is_folder) of everything directly in ``folder``, empty folders included, as a written table."""
    target = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    found, schema = list_folder(spark, folder), "name string, is_folder boolean"
    spark.createDataFrame([], schema).write.parquet(target)
    while names := list(itertools.islice(found, LISTED_AT_ONCE)):
        spark.createDataFrame(names, schema).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small UTF-8 file; an existing one is an error."""
    system, place = _located(spark, path)
    out = system.create(place, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """The text of one small UTF-8 file, also of one whose name Spark's readers skip."""
    system, place = _located(spark, path)
    stream = system.open(place)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_single_file(df: DataFrame, path: str, form: str, options: dict | None = None) -> None:
    """Write the rows of ``df`` in their order as the one file ``path``.

    One task copies the sorted partitions one after the other, a row at a time, so it never holds
    them; the finished file then gets its name. An existing file is an error.
    """
    spark = df.sparkSession
    system, place = _located(spark, path)
    if system.exists(place):
        raise FileExistsError(path)
    folder = f"{path}.{uuid.uuid4().hex}"
    df.coalesce(1).write.options(**(options or {})).format(form).save(folder)
    parts = [name for name, _ in list_folder(spark, folder) if name.startswith("part-")]
    if len(parts) > 1:
        raise RuntimeError(f"{folder}: {len(parts)} part files for one file")
    if parts:
        if not system.rename(_located(spark, f"{folder}/{parts[0]}")[1], place):
            raise OSError(f"cannot name {path}")
    else:
        header = ",".join(df.columns) + "\n" if (options or {}).get("header") == "true" else ""
        write_text_file(spark, path, header)
    # What is left is this run's own marker file.
    system.delete(_located(spark, folder)[1], True)
