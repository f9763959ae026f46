"""Training data partitioned for reproducible, distributed MLlib fits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arrays import double_array_literal
from riskloom.operators.encoding import MAX_LISTED_CODES, categorical_slots
from riskloom.operators.layout import num_tasks_for_training, num_tasks_for_aggregation
from riskloom.operators.profiles import VectorShape, compute_vector_shape
from riskloom.sources.workspace import materialize

Codes = Sequence[Sequence[int]]

# Declaring both classes avoids a label scan per fit and allows a small fold to contain only one class.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def renumbered(features: Column, codes: Codes) -> Column:
    """Replace each categorical slot of an ML vector with its index in ``codes``. Unknown codes are indexed last."""
    values = vector_to_array(features)
    indexes = [
        F.coalesce(
            F.nullifzero(
                F.array_position(double_array_literal(slot_codes), values[slot])
            )
            - 1.0,
            F.lit(len(slot_codes)),
        )
        for slot, slot_codes in enumerate(codes)
    ]
    return array_to_vector(
        F.concat(F.array(*indexes), F.slice(values, len(codes) + 1, F.size(values)))
    )


def _repartition_by_id(examples: DataFrame, num_partitions: int) -> DataFrame:
    return examples.repartition(num_partitions, "example_id").sortWithinPartitions(
        "example_id", "customer_id", "target"
    )


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Checkpointed training rows with a ``features`` ML vector of size ``width``, categorical slots first."""

    rows: DataFrame
    n_rows: int
    width: int
    n_categorical: int

    def __post_init__(self) -> None:
        if not self.n_rows:
            raise ValueError("there are no rows to train on")

    @classmethod
    def of(cls, examples: DataFrame, shape: VectorShape | None = None) -> TrainingSet:
        """Build a training set from ``example_id, customer_id, features, target``, keeping duplicates and extra columns.

        Bootstrap samples are seeded per partition, so rows are partitioned and sorted by id to make the model
        independent of the file layout. Checkpointing avoids recomputing the lineage on every iteration and
        task retry. If ``shape`` is provided, the input is evaluated only once.
        """
        n_rows, width = shape or compute_vector_shape(examples)
        df = _repartition_by_id(
            examples, num_tasks_for_training(examples.sparkSession, n_rows, width)
        )
        df = df.withColumn("features", array_to_vector("features"))
        return cls.as_laid_out(
            materialize(df), n_rows, width, categorical_slots(examples)
        )

    @classmethod
    def as_laid_out(
        cls, df: DataFrame, n_rows: int, width: int, n_categorical: int
    ) -> TrainingSet:
        """Wrap ML vectors without repartitioning. The input must be cheap to read and deterministically ordered."""
        df = df.withMetadata("target", BINARY_LABEL_METADATA).withMetadata(
            "features", {"ml_attr": {"num_attrs": width}}
        )
        return cls(df, n_rows, width, min(n_categorical, width))

    def where(self, condition: Column, max_tasks: int | None = None) -> TrainingSet:
        """Return a filtered subset, such as all folds but one. Excluded rows do not leak into fits on it.

        The subset is checkpointed separately because it is used by many fits, each reading it several times.
        """
        filtered_df = self.rows.where(condition)
        if max_tasks and self.rows.rdd.getNumPartitions() > max_tasks:
            filtered_df = _repartition_by_id(filtered_df, max_tasks)
        filtered_df = materialize(filtered_df)
        return TrainingSet(
            filtered_df, filtered_df.count(), self.width, self.n_categorical
        )

    @cached_property
    def codes(self) -> Codes:
        """The distinct codes of each categorical slot, in ascending order."""
        categorical_values = F.slice(
            vector_to_array("features"), 1, self.n_categorical
        ).cast("array<int>")
        pairs = (
            self.rows.select(F.posexplode(categorical_values))
            .distinct()
            .orderBy("col")
            .take(MAX_LISTED_CODES + 1)
        )
        if len(pairs) > MAX_LISTED_CODES:
            raise ValueError(
                f"trees cannot split on more than {MAX_LISTED_CODES} categories"
            )
        return [
            [code for slot, code in pairs if slot == i]
            for i in range(self.n_categorical)
        ]

    @property
    def min_bins(self) -> int:
        """The minimum number of bins a tree needs to distinguish all categories in every slot."""
        return max(map(len, self.codes), default=0)

    @property
    def renumbering(self) -> Codes:
        """The :attr:`codes` if any slot has gaps, else an empty list. Trees require contiguous codes."""
        return (
            self.codes
            if any(
                slot_codes != list(range(len(slot_codes))) for slot_codes in self.codes
            )
            else []
        )

    @cached_property
    def rows_for_sums(self) -> DataFrame:
        """The rows for fits that only compute sums, where partitioning affects nothing but rounding.

        Every task returns a result on every iteration, so large tables are coalesced, which needs no shuffle.
        """
        num_tasks = num_tasks_for_aggregation(
            self.rows.sparkSession, self.n_rows, self.width
        )
        return (
            self.rows.coalesce(num_tasks)
            if self.rows.rdd.getNumPartitions() > num_tasks
            else self.rows
        )

    @cached_property
    def rows_for_trees(self) -> DataFrame:
        """The rows with their categorical slots marked as nominal in the column metadata.

        MLlib treats every index below a slot's cardinality as a category and rejects more categories than rows.
        Reindexing to contiguous codes keeps a slot nominal regardless of the row count.
        """
        features = (
            renumbered(F.col("features"), self.renumbering)
            if self.renumbering
            else F.col("features")
        )
        nominal_attrs = [
            {"idx": slot, "num_vals": len(slot_codes)}
            for slot, slot_codes in enumerate(self.codes)
        ]
        ml_attr = {
            "num_attrs": self.width,
            "attrs": {"nominal": nominal_attrs} if nominal_attrs else {},
        }
        return self.rows.withColumn("features", features).withMetadata(
            "features", {"ml_attr": ml_attr}
        )
