"""Replacing tables version by version, and publishing views.

A table lives in a folder of versions, ``<location>/version=<stamp>``. Replacing it writes a new
version next to the old ones and, when that is complete, a record of it: an empty file named after
the stamp in ``<location>/_complete``. Readers take the version of the newest record and look at no
other, so they never see a half-written table, and a failed write leaves the previous version current.

Old versions stay until they are retired. A process retires only versions that it wrote itself;
those of others are up to the owner of the folder.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sources.folders import names_in, note_made, remove_made, was_made, write_record

RECORDS = "_complete"


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _version_path(location: str, version: str) -> str:
    return f"{location.rstrip('/')}/version={version}"


def _write_version(df: DataFrame, location: str) -> str:
    """Write a version and its record; returns the version's folder."""
    version = _new_version()
    path = note_made(_version_path(location, version))
    df.write.mode("errorifexists").parquet(path)
    write_record(df.sparkSession, f"{location.rstrip('/')}/{RECORDS}/{version}")
    return path


def replace_table(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as the new current version of the table at ``location`` and read it back."""
    return df.sparkSession.read.schema(df.schema).parquet(_write_version(df, location))


def replace_tables(tables: dict[str, DataFrame], location: str) -> dict[str, DataFrame]:
    """Replace several independent tables under ``location`` at once.

    Each write is its own Spark job; submitting them from several driver threads lets the
    scheduler run them side by side instead of one after another.
    """
    if not tables:
        return {}
    workers = min(len(tables), 8)
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {
            name: pool.submit(replace_table, df, f"{location.rstrip('/')}/{name}")
            for name, df in tables.items()
        }
        return {name: future.result() for name, future in futures.items()}


def current_table(spark: SparkSession, location: str) -> DataFrame:
    """The newest complete version of the table at ``location``, also when that has no rows.

    A plain read of ``location`` would return the rows of all versions together.
    """
    complete = names_in(spark, f"{location.rstrip('/')}/{RECORDS}")
    if not complete:
        raise FileNotFoundError(f"{location} has no complete version")
    return spark.read.parquet(_version_path(location, complete[-1]))


def retire_versions(spark: SparkSession, location: str, keep: int = 1) -> int:
    """Remove the versions that this process wrote, but for the newest ``keep`` of the table; returns their number.

    Nothing may still be reading them.
    """
    complete = names_in(spark, f"{location.rstrip('/')}/{RECORDS}")
    old = [path for version in complete[: max(len(complete) - max(keep, 1), 0)] if was_made(path := _version_path(location, version))]
    for path in old:
        remove_made(spark, path)
    return len(old)


def stage_table(df: DataFrame, location: str, schema: StructType) -> DataFrame:
    """Store rows under declared column types, matched by position, and read them back.

    Each call replaces the staged table (a new version), it never appends to it.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError("staged rows must have one column per declared field")
    typed = df.select(
        *[
            F.col(f"`{src}`").cast(field.dataType).alias(field.name)
            for src, field in zip(df.columns, schema.fields)
        ]
    )
    return df.sparkSession.read.schema(schema).parquet(_write_version(typed, location))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view for dashboards and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
