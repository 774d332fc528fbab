"""One-row results attached to every row of another DataFrame.

The row becomes a single struct-valued scalar subquery. Spark evaluates it once and reuses
the value wherever a field is referenced, so attaching several statistics costs one
aggregate, with no cross join and no shuffle of the large side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_scalar(one_row: DataFrame) -> Column:
    """Struct Column holding the single row of ``one_row``; read fields with ``col[name]``."""
    return one_row.select(F.struct(*[F.col(f"`{c}`") for c in one_row.columns])).scalar()
