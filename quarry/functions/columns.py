"""Column-level helpers shared by the studies.

All helpers return ``pyspark.sql.Column`` expressions built from built-in functions, so
they stay inside whole-stage code generation and are pushed through the optimizer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters treated as white space around counter text and inside transcripts.
_SPACE = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_col(c), rf"^{_SPACE}+|{_SPACE}+$", "")


def parse_count(c: ColumnOrName) -> Column:
    """Counter text to ``bigint``.

    The text is trimmed, a decimal number is truncated toward zero (``'12.0'`` is 12,
    ``'-3.7'`` is -3), and empty or malformed text becomes NULL.
    """
    as_decimal = strip_space(c).try_cast("decimal(38,9)")
    return as_decimal.try_cast("bigint")


def is_malformed_count(c: ColumnOrName) -> Column:
    """True for counter text that is non-empty after trimming yet does not parse."""
    text = strip_space(c)
    return (
        _col(c).isNotNull()
        & (F.length(text) > 0)
        & text.try_cast("decimal(38,9)").isNull()
    )


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator * 100`` in double; NULL for a NULL input or a zero denominator."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return F.when(den != 0, num / den * 100)


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """True division in double; NULL for a NULL input or a zero denominator."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return F.when(den != 0, num / den)


def local_day(c: ColumnOrName) -> Column:
    """Calendar date written in a local timestamp text such as ``2017-07-05 00:12:00+03``.

    The UTC offset is ignored, so the result does not depend on the session time zone.
    Unparseable text is NULL.
    """
    return strip_space(c).try_cast("date")


def range_bucket(
    c: ColumnOrName,
    bands: Sequence[tuple[float | None, float | None, str]],
    default: str | None = None,
) -> Column:
    """Label of the first band whose inclusive ``[low, high]`` bounds contain the value.

    ``None`` as a bound leaves that side open. Values matching no band get ``default``.
    """
    value = _col(c)
    expr = None
    for low, high, label in bands:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (value >= low)
        if high is not None:
            cond = cond & (value <= high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def band_order(c: ColumnOrName, labels: Sequence[str]) -> Column:
    """1-based position of a band label in ``labels``; NULL for other labels."""
    value = _col(c)
    expr = None
    for i, label in enumerate(labels, start=1):
        expr = F.when(value == label, i) if expr is None else expr.when(value == label, i)
    return expr


def row_sum(cols: Sequence[ColumnOrName]) -> Column:
    """Sum across columns that skips missing values; an all-missing row gives 0."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(_col(c).cast("double"), F.lit(0.0))
    return total


def canonical_label(c: ColumnOrName) -> Column:
    """Label compared after trimming and ignoring case, spelled with an upper-case initial.

    Empty labels become NULL.
    """
    text = F.lower(strip_space(c))
    return F.when(
        F.length(text) > 0,
        F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, 2, 1 << 30)),
    )
