"""Frequency tables, contingency tables and Pearson's chi-square test.

Cell counts are one partial-then-final aggregation of the input. The chi-square statistic
needs only the observed cells: with ``E = row_total * col_total / n`` the cells that never
occur contribute ``sum(E) = n - sum(E over observed cells)``, and the smallest expected count
of the whole grid is ``min(row_total) * min(col_total) / n``. Row and column totals are
windows partitioned by each label, so no step gathers the table in one task and no grid
of label pairs is built for the test.

The complete grid (for expected counts per pair) is the product of the two margins, which have
one row for each label; its size is that of the answer.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.distributions import chi2_upper_tail
from quarry.operators.scalars import row_scalar


def frequencies(df: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    """Long frequency table ``(metric, value, count)``; NULL is a value of its own.

    ``metrics`` maps the metric name written in the output to its column. Counts of one
    metric sum to the row count of ``df``.
    """
    tagged = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("metric"), F.col(col).alias("value"))
                    for name, col in metrics.items()
                ]
            )
        ).alias("_s")
    ).select("_s.metric", "_s.value")
    return tagged.groupBy("metric", "value").agg(F.count(F.lit(1)).alias("count"))


def cell_counts(df: DataFrame, row: str, col: str) -> DataFrame:
    """Counts ``_n`` per observed ``(row, col)`` pair; rows with a NULL label are dropped."""
    return (
        df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
        .groupBy(row, col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def _grid(df: DataFrame, row: str, col: str) -> DataFrame:
    """Every ``(row, col)`` label pair with ``_n`` (0 when absent), ``_row_total``,
    ``_col_total`` and ``_total``."""
    cells = cell_counts(df, row, col)
    columns = cells.groupBy(col).agg(F.sum("_n").alias("_col_total"))
    rows = cells.groupBy(row).agg(F.sum("_n").alias("_row_total"))
    total = row_scalar(cells.agg(F.sum("_n").alias("n")))["n"]
    grid = rows.crossJoin(columns).withColumn("_total", total)
    return grid.join(cells, [row, col], "left").withColumn(
        "_n", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    )


def contingency(df: DataFrame, row: str, col: str, observed: str = "observed") -> DataFrame:
    """Counts per ``(row, col)`` label pair, pairs that never occur included as 0.

    Rows with a NULL label on either side are dropped.
    """
    return _grid(df, row, col).select(row, col, F.col("_n").alias(observed))


def expected_counts(
    df: DataFrame, row: str, col: str, *, minimum: float = 5.0
) -> DataFrame:
    """Every label pair with ``observed``, ``expected = row total * column total / n`` and
    ``below_minimum = expected < minimum``."""
    grid = _grid(df, row, col)
    expected = F.col("_row_total").cast("double") * F.col("_col_total") / F.col("_total")
    return grid.select(
        row,
        col,
        F.col("_n").alias("observed"),
        expected.alias("expected"),
        (expected < minimum).alias("below_minimum"),
    )


def _excess(diff: Column) -> Column:
    """Yates-corrected distance: ``max(diff - 0.5, 0)``."""
    return F.greatest(diff - 0.5, F.lit(0.0))


def chi_square(
    df: DataFrame,
    row: str,
    col: str,
    *,
    correction: bool = True,
    minimum: float = 5.0,
) -> DataFrame:
    """Pearson's chi-square test of independence between two label columns.

    One row: ``chi2``, ``dof = (rows - 1)(columns - 1)``, ``p_value``, ``n`` and
    ``low_expected`` (any expected count of the complete grid below ``minimum``). With
    ``correction`` and one degree of freedom each ``|observed - expected|`` is reduced by
    0.5, not below 0 (Yates). At zero degrees of freedom chi2 is 0 and the p-value 1.
    """
    cells = cell_counts(df, row, col)
    # The total is attached once as a column, so its scalar subquery appears once.
    n = row_scalar(cells.agg(F.sum("_n").alias("n")))["n"]
    margins = cells.withColumns(
        {
            "_r": F.sum("_n").over(Window.partitionBy(row)),
            "_c": F.sum("_n").over(Window.partitionBy(col)),
        }
    ).withColumn("_total", n.cast("double"))
    o = F.col("_n").cast("double")
    e = F.col("_r").cast("double") * F.col("_c") / F.col("_total")
    rc = F.col("_r").cast("decimal(38,0)") * F.col("_c").cast("decimal(38,0)")
    summary = margins.agg(
        F.sum("_n").alias("n"),
        F.count(F.lit(1)).alias("_cells"),
        F.count_distinct(row).alias("_rows"),
        F.count_distinct(col).alias("_cols"),
        F.sum((o - e) * (o - e) / e).alias("_observed_terms"),
        F.sum(rc).alias("_observed_rc"),
        F.sum(_excess(F.abs(o - e)) ** 2 / e).alias("_yates_observed"),
        F.sum(_excess(e) ** 2 / e).alias("_yates_if_empty"),
        F.min("_r").alias("_r_lo"),
        F.max("_r").alias("_r_hi"),
        F.min("_c").alias("_c_lo"),
        F.max("_c").alias("_c_hi"),
    )
    total = F.col("n").cast("double")
    # Cells that never occur contribute their expected count: (n^2 - sum(r c)) / n, exact.
    empty_terms = (
        F.col("n").cast("decimal(38,0)") * F.col("n").cast("decimal(38,0)") - F.col("_observed_rc")
    ).cast("double") / total
    plain = F.col("_observed_terms") + empty_terms
    dof = (F.greatest(F.col("_rows") - 1, F.lit(0)) * F.greatest(F.col("_cols") - 1, F.lit(0))).cast(
        "int"
    )
    if correction:
        # One degree of freedom means a 2 x 2 table, whose row and column totals are exactly
        # the minimum and the maximum; the empty cells' corrected terms are the grid's terms
        # minus those of the observed cells.
        grid_terms = None
        for r in ("_r_lo", "_r_hi"):
            for c in ("_c_lo", "_c_hi"):
                ex = F.col(r).cast("double") * F.col(c) / total
                term = _excess(ex) ** 2 / ex
                grid_terms = term if grid_terms is None else grid_terms + term
        empty_yates = F.when(F.col("_cells") == 4, F.lit(0.0)).otherwise(
            grid_terms - F.col("_yates_if_empty")
        )
        yates = F.col("_yates_observed") + empty_yates
        statistic = F.when(dof == 1, yates).otherwise(plain)
    else:
        statistic = plain
    chi2 = F.when(dof > 0, statistic).otherwise(F.lit(0.0))
    low = F.coalesce(F.col("_r_lo").cast("double") * F.col("_c_lo") / total < minimum, F.lit(False))
    return summary.select(
        chi2.alias("chi2"),
        dof.alias("dof"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        low.alias("low_expected"),
    ).select(
        "chi2",
        "dof",
        chi2_upper_tail(F.col("chi2"), F.col("dof")).alias("p_value"),
        "n",
        "low_expected",
    )
