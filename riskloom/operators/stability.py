"""Distribution drift from a baseline, measured by the population stability index (PSI)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.metrics import is_number
from riskloom.operators.joins import lookup_join
from riskloom.operators.ranking import add_running_totals, assign_range_slices
from riskloom.sources.workspace import materialize

# Substitute count for a bin that is empty in only one of the two distributions, to keep the logarithm finite.
_EMPTY_BIN_PSEUDOCOUNT = 0.5


def compute_psi(
    baseline: DataFrame,
    observed: DataFrame,
    group_cols: Sequence[str],
    period_col: str,
    n_bins: int = 10,
) -> DataFrame:
    """Return ``n_rows``, ``n_missing`` and the ``psi`` against the baseline per group and period of ``observed``.

    Both inputs need non-null group columns and a ``value`` column. Bin edges are the baseline's exact quantiles, so
    ties fall in the same bin. Values above the baseline maximum go to an overflow bin, and null and NaN share a
    missing-value bin. Groups absent from the baseline are dropped. By convention, a PSI below 0.1 is stable and one
    above 0.25 calls for retraining.
    """
    bins = materialize(_compute_baseline_bins(baseline, group_cols, n_bins))
    value = F.col("value")
    bin_id = F.when(
        is_number("value"), 1 + F.size(F.filter("edges", lambda edge: edge < value))
    ).otherwise(0)
    binned = (
        lookup_join(observed, bins.drop("expected"), group_cols)
        .groupBy(*group_cols, period_col, bin_id.alias("bin"))
        .count()
    )
    counts = binned.groupBy(*group_cols, period_col).agg(
        _collect_bin_counts().alias("counts"), F.sum("count").alias("n_rows")
    )
    return lookup_join(materialize(counts), bins.drop("edges"), group_cols).select(
        *group_cols,
        period_col,
        "n_rows",
        F.zeroifnull(F.col("counts")[0]).alias("n_missing"),
        _psi_expr().alias("psi"),
    )


def _compute_baseline_bins(
    baseline: DataFrame, group_cols: Sequence[str], n_bins: int
) -> DataFrame:
    """Return each group's upper bin ``edges``, ``expected`` counts by bin index, and total count ``n_expected``."""
    value = F.when(is_number("value"), F.col("value")).alias("value")
    counts = baseline.groupBy(*group_cols, value).agg(
        F.count("*").alias("count"), F.count(value).alias("known")
    )
    sliced_df = materialize(assign_range_slices(counts, group_cols, [F.asc("value")]))
    totals = add_running_totals(sliced_df, group_cols, [F.asc("value")], ["known"])

    quantile = F.when(
        F.col("known") > 0, F.expr(f"(known_so_far - known) * {n_bins} DIV known_total")
    )
    bins = totals.groupBy(*group_cols, quantile).agg(
        F.max("value").alias("edge"), F.sum("count").alias("count")
    )
    sorted_bins = F.sort_array(
        F.collect_list(F.when(F.isnotnull("edge"), F.struct("edge", "count")))
    )
    n_missing = F.sum(F.when(F.isnull("edge"), F.col("count")))
    expected_counts = F.concat(F.array(n_missing), sorted_bins["count"])
    return bins.groupBy(*group_cols).agg(
        sorted_bins["edge"].alias("edges"),
        F.map_from_arrays(
            F.sequence(F.lit(0), F.size(sorted_bins)), expected_counts
        ).alias("expected"),
        F.sum("count").alias("n_expected"),
    )


def _collect_bin_counts() -> Column:
    return F.map_from_entries(F.sort_array(F.collect_list(F.struct("bin", "count"))))


def _psi_expr() -> Column:
    def compute_bin_psi(_: Column, observed: Column, expected: Column) -> Column:
        observed_frac = F.coalesce(observed, F.lit(_EMPTY_BIN_PSEUDOCOUNT)) / F.col(
            "n_rows"
        )
        expected_frac = F.coalesce(expected, F.lit(_EMPTY_BIN_PSEUDOCOUNT)) / F.col(
            "n_expected"
        )
        return F.when(observed.isNull() & expected.isNull(), 0.0).otherwise(
            (observed_frac - expected_frac) * F.log(observed_frac / expected_frac)
        )

    psi_terms = F.map_values(F.map_zip_with("counts", "expected", compute_bin_psi))
    return F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x)
