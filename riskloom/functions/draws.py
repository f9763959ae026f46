"""Deterministic sampling and splitting based on a seeded hash of a key.

Unlike ``rand`` and ``randomSplit``, a hash of the key is stable across task retries, file layouts and engines,
and when other rows are added. It also needs no sort or shuffle. Because every row has the same probability
regardless of its label, each class is split in the same proportions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 2024
TRAIN_FRACTION = 0.8
SAMPLE_FRACTION = 0.01


def uniform(salt: str, key: str, seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1) from the first 32 bits of the MD5 of ``salt:seed:key``.

    Different salts produce independent values, so sampling is not correlated with the train/test split.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / float(2**32)


def assign_split(
    key: str, seed: int = SEED, train_fraction: float = TRAIN_FRACTION
) -> Column:
    """Assign ``train`` with probability ``train_fraction``, otherwise ``test``."""
    return F.when(uniform("split", key, seed) < train_fraction, "train").otherwise(
        "test"
    )


def assign_sample_split(
    key: str, seed: int = SEED, sample_fraction: float = SAMPLE_FRACTION
) -> Column:
    """Assign ``train_small`` or ``test_small`` to keys in the development sample, and null to the rest.

    The sample is consistent with the full split, so ``test_small`` never contains the full model's training rows.
    """
    return F.when(
        uniform("sample", key, seed) < sample_fraction,
        F.concat(assign_split(key, seed), F.lit("_small")),
    )


def assign_fold(key: str, n_folds: int | Column, seed: int = SEED) -> Column:
    """Assign a cross-validation fold from 0 to ``n_folds - 1`` with equal probability."""
    return F.floor(uniform("fold", key, seed) * n_folds).cast("int")


def assign_systematic_split() -> Column:
    """Assign ``test`` to rows whose ``statement_id`` is divisible by 5, otherwise ``train``."""
    return F.when(F.col("statement_id") % 5 == 0, "test").otherwise("train")
