"""Small records in shared folders, and the removal of folders that this process made itself.

Both go through Hadoop's file systems, so they work wherever Spark can write.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_made: set[str] = set()


def _located(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def note_made(path: str) -> str:
    """Remember that this process makes the folder at ``path``, which it may therefore remove."""
    _made.add(path)
    return path


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder with all that is in it; only one that ``note_made`` was told of."""
    if path not in _made:
        raise ValueError(f"{path} was not made by this process")
    system, place = _located(spark, path)
    system.delete(place, True)
    _made.discard(path)


def was_made(path: str) -> bool:
    return path in _made


def write_record(spark: SparkSession, path: str) -> None:
    """Create an empty file, in one step; an existing one is an error."""
    system, place = _located(spark, path)
    system.create(place, False).close()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder, in order; none if there is no such folder."""
    system, place = _located(spark, path)
    return sorted(x.getPath().getName() for x in system.listStatus(place)) if system.exists(place) else []
