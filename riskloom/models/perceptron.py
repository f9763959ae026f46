"""Training for large multilayer perceptrons, with matrix multiplication in NumPy on the executors.

Without native BLAS, MLlib multiplies small blocks of doubles in the JVM, which is many times slower. This module
uses the same initial weights, loss and solver type as MLlib, and returns a standard MLlib model. It multiplies in
single precision, so over many iterations the weights drift from those that MLlib would produce.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from riskloom.functions import gradients
from riskloom.models.descent import LossAndGradient, minimize_lbfgs
from riskloom.models.training_set import TrainingSet

# Threshold on rows times weights. Below it, Python task overhead outweighs the speedup over the JVM.
_LARGE_PASS = 100_000_000

# Maximum number of partial gradients per network that a task or the driver sums.
_FAN_IN = 16

cloudpickle.register_pickle_by_value(gradients)


def is_large(layers: Sequence[int], n_rows: int) -> bool:
    """Return whether training time is dominated by matrix multiplication rather than task startup."""
    return n_rows * sum(_count_weights_per_layer(layers)) >= _LARGE_PASS


def fit_perceptrons(
    estimators: Sequence[Estimator], training: TrainingSet
) -> list[Model]:
    """Fit perceptrons with identical layers on all rows. They are optimized independently but share each data pass."""
    spark = training.rows.sparkSession
    layers = estimators[0].getLayers()
    optimizers = [
        minimize_lbfgs(_initialize_weights(spark, est), est.getMaxIter(), est.getTol())
        for est in estimators
    ]
    points = dict(enumerate(map(next, optimizers)))
    fitted_weights = {}
    train_df = training.rows.select(
        vector_to_array("features", "float32").alias("features"), "target"
    )
    tiles = train_df.mapInArrow(gradients.pack_tiles, gradients.TILE_SCHEMA).rdd.map(
        tuple
    )
    tiles.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        while points:
            networks = [
                (point.astype(np.float32), estimators[i].getBlockSize())
                for i, point in points.items()
            ]
            for index, evaluation in zip(
                list(points),
                _compute_loss_and_gradients(tiles, layers, networks),
                strict=True,
            ):
                try:
                    points[index] = optimizers[index].send(evaluation)
                except StopIteration as stop:
                    fitted_weights[index] = stop.value
                    del points[index]
    finally:
        tiles.unpersist()
    return [
        _to_mllib_model(spark, estimator, fitted_weights[index])
        for index, estimator in enumerate(estimators)
    ]


def _count_weights_per_layer(layers: Sequence[int]) -> list[int]:
    return [(n_in + 1) * n_out for n_in, n_out in itertools.pairwise(layers)]


def _initialize_weights(spark: SparkSession, estimator: Estimator) -> np.ndarray:
    """Reproduce MLlib's initial weights, which use the same random sequence as ``rand`` in the first partition."""
    layers = estimator.getLayers()
    sizes = _count_weights_per_layer(layers)
    samples = (
        spark.range(sum(sizes), numPartitions=1)
        .select(F.rand(estimator.getSeed()))
        .toArrow()[0]
        .to_numpy()
    )
    return (samples * 4.8 - 2.4) / np.repeat(np.sqrt(layers[:-1]), sizes)


def _compute_loss_and_gradients(
    tiles: RDD, layers: Sequence[int], networks: Sequence[tuple[np.ndarray, int]]
) -> list[LossAndGradient]:
    """Compute each network's loss and gradient over all rows, averaged over its blocks."""
    broadcast_networks = tiles.context.broadcast(networks)

    def sum_partition(
        partition_id: int, partition_tiles: Iterator[tuple]
    ) -> list[tuple]:
        return [
            (
                partition_id,
                gradients.compute_partition_gradients(
                    partition_tiles, layers, broadcast_networks.value
                ),
            )
        ]

    try:
        partial_sums, n_partitions = (
            tiles.mapPartitionsWithIndex(sum_partition),
            tiles.getNumPartitions(),
        )
        while n_partitions > _FAN_IN:
            n_partitions = math.ceil(n_partitions / _FAN_IN)
            partial_sums = partial_sums.groupBy(
                lambda pair: pair[0] // _FAN_IN, n_partitions, int
            ).mapValues(gradients.add_in_order)
        totals = gradients.add_in_order(partial_sums.collect())
    finally:
        broadcast_networks.destroy()
    return [
        (float(loss / n_blocks), gradient / n_blocks)
        for n_blocks, loss, gradient in zip(*totals)
    ]


def _to_mllib_model(
    spark: SparkSession, estimator: Estimator, weights: np.ndarray
) -> Model:
    """Wrap ``weights`` in an MLlib model by fitting for zero iterations, since the model has no public constructor."""
    zeros = array_to_vector(F.array_repeat(F.lit(0.0), estimator.getLayers()[0]))
    dummy_df = spark.range(1, numPartitions=1).select(
        zeros.alias("features"), F.lit(0).alias("target")
    )
    model = estimator.fit(
        dummy_df,
        {estimator.maxIter: 0, estimator.initialWeights: Vectors.dense(weights)},
    )
    model.clear(model.initialWeights)
    return model.copy({model.maxIter: estimator.getMaxIter()})
