"""Adding rows to folders exactly once, however often the same addition is tried.

A landing has a name. Its rows are first written to a folder of its own, then moved file by file to where
they belong, and then marked as landed. A landing that was cut short goes on where it stopped when it is
tried again; one that was finished changes nothing. It needs no memory outside the storage it writes to.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _at(spark: SparkSession, path: str):
    """The file system that holds `path`, and the path as that system's own."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    files, place = _at(spark, path)
    return files.exists(place)


def mark(spark: SparkSession, path: str) -> None:
    """An empty file at `path`."""
    files, place = _at(spark, path)
    files.create(place, True).close()


def move_in(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file into `folder`; nothing happens if it has moved before."""
    files, file = _at(spark, path)
    if files.exists(file):
        files.mkdirs(_at(spark, folder)[1])
        if not files.rename(file, _at(spark, f"{folder}/{file.getName()}")[1]):
            raise OSError(f"could not move {path} to {folder}")


def lasting_name(spark: SparkSession, folder: str) -> str:
    """A unique name, made up when first asked for and kept in `folder` from then on."""
    files, place = _at(spark, f"{folder}/_name")
    if not files.exists(place):
        files.mkdirs(_at(spark, f"{folder}/_name/{uuid.uuid4().hex}")[1])
    return files.listStatus(place)[0].getPath().getName()


def is_landed(spark: SparkSession, root: str, name: str) -> bool:
    return exists(spark, f"{root}/_landings/{name}/_landed")


def land(
    rows: DataFrame,
    root: str,
    name: str,
    keys: list[str] | None = None,
    prepare: Callable[[list[dict]], dict[str, str]] | None = None,
    max_records_per_file: int = 0,
) -> bool:
    """Add `rows` as Parquet below `root`, in `key=value` folders if `keys` are given; False if `name` had landed before.

    `prepare` is told the folders' key values before any file is moved and may name another place for a folder,
    by its path below `root`. Additions to one root take turns with whatever else changes its files.
    """
    spark, keys = rows.sparkSession, keys or []
    if is_landed(spark, root, name):
        return False
    staged = f"{root}/_landings/{name}/rows"
    if not exists(spark, f"{staged}/_SUCCESS"):
        writer = (rows.hint("rebalance", *keys) if keys else rows).write.mode("overwrite")
        writer.partitionBy(*keys).option("maxRecordsPerFile", max_records_per_file).parquet(staged)
    files, _ = _at(spark, root)
    # Folders stay when their files have moved, so that a landing tried again still knows all of them.
    found = files.globStatus(_at(spark, staged + "/*=*" * len(keys))[1])
    folders = ["/".join(str(status.getPath()).split("/")[-len(keys):]) if keys else "" for status in found]
    places = prepare([dict(part.split("=", 1) for part in folder.split("/")) for folder in folders]) if prepare else {}
    for status, folder in zip(found, folders, strict=True):
        _, place = _at(spark, places.get(folder, f"{root}/{folder}".rstrip("/")))
        files.mkdirs(place)
        for file in files.listStatus(status.getPath()):
            own = file.getPath().getName()
            if not own.startswith(("_", ".")) and not files.rename(file.getPath(), _at(spark, f"{place}/{own}")[1]):
                raise OSError(f"could not move {file.getPath()} to {place}")
    mark(spark, f"{root}/_landings/{name}/_landed")
    return True
