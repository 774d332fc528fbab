"""Per-batch change logs for streaming results kept in update mode.

Each micro-batch's changed rows are written to ``<location>/batch=<id>/attempt=a<uuid>``.
A batch replayed after a failure writes a second attempt with the same rows instead of
deleting the first, and readers keep, per key, the row from the highest batch. Nothing is
ever removed, so a crash at any point leaves a readable log.

Every ``FULL_EVERY``-th batch writes the whole current result (``attempt=full-<uuid>``). Readers
start from the last of these, so what they read stays near the size of the result.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

FULL_EVERY = 50


def write_batch(df: DataFrame, location: str, batch_id: int, keys: Sequence[str]) -> DataFrame:
    """Append one micro-batch's rows as a new attempt of batch ``batch_id``; returns what was written.

    ``keys`` tell the rows of the result apart. The returned rows are those of the whole result when
    it was this batch's turn to write it.
    """
    spark, kind, schema = df.sparkSession, "a", df.schema
    if batch_id % FULL_EVERY == FULL_EVERY - 1:
        earlier = read_log(spark, location, schema, batch_id - 1)
        df = _latest(earlier.unionByName(df.withColumn("batch", F.lit(batch_id))), keys, schema)
        kind = "full-"
    path = f"{location.rstrip('/')}/batch={batch_id}/attempt={kind}{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)


def read_log(
    spark: SparkSession, location: str, schema: StructType, up_to: int | None = None
) -> DataFrame:
    """Logged rows with their ``batch`` number, from the last whole result on; empty without a log.

    With ``up_to``, later batches count as not written, whole results included.
    """
    try:
        logged = spark.read.parquet(location)
    except AnalysisException:
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(0))
    whole = [re.search(r"/batch=(\d+)/attempt=full-", file) for file in logged.inputFiles()]
    numbers = [int(m[1]) for m in whole if m]
    start = max((n for n in numbers if up_to is None or n <= up_to), default=0)
    logged = logged.where(F.col("batch") >= start).drop("attempt")
    return logged if up_to is None else logged.where(F.col("batch") <= up_to)


def _latest(logged: DataFrame, keys: Sequence[str], schema: StructType) -> DataFrame:
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = logged.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch")).alias("_row")
    )
    return latest.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values]).select(
        *[f.name for f in schema.fields]
    )


def latest_rows(
    spark: SparkSession, location: str, keys: Sequence[str], schema: StructType
) -> DataFrame:
    """Current result: for each key, the row written by the highest batch."""
    return _latest(read_log(spark, location, schema), keys, schema)
