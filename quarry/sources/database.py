"""Copying relational database tables with parallel range reads over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.staging import replace_table


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    num_partitions: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a whole table; with ``partition_column`` (numeric, date or timestamp) the read is
    split into ``num_partitions`` ranges between the column's bounds, read in parallel."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds_query = (
        f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
        f"FROM {table}) bounds"
    )
    lo, hi = spark.read.jdbc(url, bounds_query, properties=props).first()
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lo,
        upperBound=hi,
        numPartitions=num_partitions,
        properties=props,
    )


def extract_tables(
    spark: SparkSession,
    url: str,
    tables: Mapping[str, str | None],
    target: str,
    *,
    num_partitions: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Copy each ``table: partition_column`` into ``<target>/<table>`` (a new version each
    run) and return ``(table_name, row_count)`` counted on the written copies."""
    counts = []
    for name, column in tables.items():
        source = read_database(
            spark,
            url,
            name,
            partition_column=column,
            num_partitions=num_partitions,
            properties=properties,
        )
        copy = replace_table(source, f"{target.rstrip('/')}/{name}")
        counts.append(copy.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        ))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
