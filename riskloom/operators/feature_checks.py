"""Pre- and post-training checks for redundant customer features and out-of-range values."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.encoding import fit_ranges
from riskloom.schema import ColumnRoles
from riskloom.sources.tables import create_small_dataframe

# Differences up to this size are treated as floating-point rounding error.
_NOISE_TOLERANCE = 1e-9


def correlate_features(features: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Compute pairwise Pearson ``correlations`` of materialized customer features, one row per statistic.

    Entries are in slot order and are null if either statistic ``is_constant``. ``max_other`` is the largest absolute
    off-diagonal correlation. Each task computes partial sums of products, so only the matrix is collected. Scaling
    by the range first preserves precision for statistics with very low variance.
    """
    ranges = sorted(
        fit_ranges(features, roles).fillna(0).collect(), key=lambda row: row.slot
    )
    spans = np.array([row.max_value - row.min_value for row in ranges])
    is_varying = spans > _NOISE_TOLERANCE
    matrix = np.zeros((len(spans), len(spans)))
    if is_varying.any():
        matrix = _compute_correlation_matrix(
            features,
            np.array([row.min_value for row in ranges]),
            np.maximum(spans, _NOISE_TOLERANCE),
        )

    correlations = np.ma.masked_array(
        matrix.clip(-1, 1), ~np.outer(is_varying, is_varying)
    )
    max_off_diagonal = np.ma.masked_where(np.eye(len(spans)), abs(correlations)).max(
        axis=1
    )
    records = zip(
        ranges,
        (~is_varying).tolist(),
        correlations.tolist(),
        max_off_diagonal.tolist(),
        strict=True,
    )
    n_customers = features.count()
    return create_small_dataframe(
        features.sparkSession,
        ((row.feature, row.slot, n_customers, *metrics) for row, *metrics in records),
        "feature string, slot int, n_customers long, is_constant boolean, correlations array<double>, max_other double",
    )


def _compute_correlation_matrix(
    features: DataFrame, min_values: np.ndarray, spans: np.ndarray
) -> np.ndarray:
    """Compute the Pearson matrix of ``stats`` in one pass. An appended column of ones yields the sums and count."""
    if not np.isfinite(spans).all():
        raise ValueError("statistics must be finite to be correlated")
    size = len(min_values) + 1

    def sum_products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size))
        for batch in batches:
            stats = (
                batch["stats"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, len(min_values))
            )
            scaled = np.column_stack(
                [(stats - min_values) / spans, np.ones(len(stats))]
            )
            sums += scaled.T @ scaled
        yield pa.record_batch({"position": np.arange(size), "sums": list(sums)})

    sum_expr = f"reduce(collect_list(sums), array_repeat(0D, {size}), (a, b) -> zip_with(a, b, (x, y) -> x + y)) AS sums"
    partial_sums = features.select("stats").mapInArrow(
        sum_products, "position long, sums array<double>"
    )
    gram = np.array(
        [
            row.sums
            for row in sorted(
                partial_sums.groupBy("position").agg(F.expr(sum_expr)).collect()
            )
        ]
    )
    centred = gram[:-1, :-1] - np.outer(gram[-1, :-1], gram[-1, :-1]) / gram[-1, -1]
    norms = np.sqrt(centred.diagonal().clip(min=_NOISE_TOLERANCE))
    matrix = centred / np.outer(norms, norms)
    np.fill_diagonal(matrix, 1)
    return matrix


def count_out_of_range(
    features: DataFrame, ranges: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Append each statistic's observed min, max and below- and above-range counts to the fitted ``ranges``."""
    values = features.select(F.posexplode("stats").alias("position", "value"))
    values = values.withColumn("slot", F.col("position") + len(roles.categorical))
    # Safe to broadcast: one row per statistic.
    counts = values.join(F.broadcast(ranges), "slot").groupBy("slot")
    counts = counts.agg(
        F.count("*").alias("n_customers"),
        F.min("value").alias("feed_min"),
        F.max("value").alias("feed_max"),
        F.count_if(
            F.col("min_value") - F.col("value")
            > _NOISE_TOLERANCE * (1 + F.abs("min_value"))
        ).alias("n_below"),
        F.count_if(
            F.col("value") - F.col("max_value")
            > _NOISE_TOLERANCE * (1 + F.abs("max_value"))
        ).alias("n_above"),
    )
    joined = ranges.join(counts, "slot", "left").fillna(
        0, ["n_customers", "n_below", "n_above"]
    )
    return joined.select(*ranges.columns, *counts.drop("slot").columns)
