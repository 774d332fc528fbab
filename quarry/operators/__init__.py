"""Reusable DataFrame operators: ordering statistics, moments, contingency tables,
rank tests, regression, nearest neighbours, sketches, lexicon sentiment and profiling."""

from quarry.operators.contingency import chi_square, contingency, expected_counts, frequencies
from quarry.operators.distributions import chi2_upper_tail
from quarry.operators.lexicon import lexicon_sentiment
from quarry.operators.moments import composite_score, correlations, moments, pearson, zscores
from quarry.operators.neighbours import nearest_rows
from quarry.operators.ordering import (
    Key,
    exact_percentiles,
    global_rank,
    ntile,
    prefix_sums,
    row_positions,
    value_ranks,
)
from quarry.operators.ranktests import kruskal_wallis, rank_sums
from quarry.operators.regression import linear_regression
from quarry.operators.sizing import bounded_broadcast, broadcast_if_small
from quarry.operators.sketches import approx_distinct, approx_percent_rank, approx_percentiles

__all__ = [
    "Key",
    "approx_distinct",
    "approx_percent_rank",
    "approx_percentiles",
    "bounded_broadcast",
    "broadcast_if_small",
    "chi2_upper_tail",
    "chi_square",
    "composite_score",
    "contingency",
    "correlations",
    "exact_percentiles",
    "expected_counts",
    "frequencies",
    "global_rank",
    "kruskal_wallis",
    "lexicon_sentiment",
    "linear_regression",
    "moments",
    "nearest_rows",
    "ntile",
    "pearson",
    "prefix_sums",
    "rank_sums",
    "row_positions",
    "value_ranks",
    "zscores",
]
