"""Per-partition loss and gradient of a multilayer perceptron. Runs on executors, so it has no riskloom imports."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

TILE_SCHEMA = "inputs binary, targets binary, first_row long, task_rows long"

# Small enough to keep a narrow network's activations in the CPU cache. Wide networks use square tiles.
_MIN_TILE_ROWS = 320


def pack_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's ``features, target`` rows into matrices with one column per example and a bias row of ones."""
    tiles, n_rows = [], 0
    for batch in batches:
        tile_rows = max(_MIN_TILE_ROWS, len(batch["features"][:1].flatten()))
        for start in range(0, len(batch), tile_rows):
            rows = batch.slice(start, tile_rows)
            inputs = rows["features"].flatten().to_numpy().reshape(len(rows), -1).T
            targets = rows["target"].to_numpy(zero_copy_only=False)
            if not (np.isfinite(inputs).all() and np.isin(targets, (0, 1)).all()):
                raise ValueError(
                    "a perceptron needs finite features and targets of 0 or 1"
                )
            inputs = np.vstack([inputs, np.ones(len(rows), np.float32)])
            tiles.append((inputs.tobytes(), targets.astype(np.int8).tobytes(), n_rows))
            n_rows += len(rows)
    for inputs, targets, start in tiles:
        yield pa.record_batch(
            {
                "inputs": [inputs],
                "targets": [targets],
                "first_row": [start],
                "task_rows": [n_rows],
            }
        )


def compute_partition_gradients(
    tiles: Iterable[tuple],
    layers: Sequence[int],
    networks: Sequence[tuple[np.ndarray, int]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block count and the sums of per-block mean loss and gradient for each ``(weights, block_size)``."""
    n_blocks = np.zeros(len(networks))
    losses = np.zeros(len(networks))
    gradients = np.zeros((len(networks), len(networks[0][0])), np.float32)
    layer_weights = [
        _split_weights_by_layer(weights, layers) for weights, _ in networks
    ]
    layer_grads = [_split_weights_by_layer(gradient, layers) for gradient in gradients]
    for inputs, targets, first_row, task_rows in tiles:
        targets = np.frombuffer(targets, np.int8)
        inputs = np.frombuffer(inputs, np.float32).reshape(-1, len(targets))
        for i, (_, block_size) in enumerate(networks):
            sample_weights = np.full(len(targets), 1 / block_size)
            if last_block_size := task_rows % block_size:
                sample_weights[max(0, task_rows - last_block_size - first_row) :] = (
                    1 / last_block_size
                )
            n_blocks[i] += sample_weights.sum()
            losses[i] += _backpropagate(
                inputs, targets, sample_weights, layer_weights[i], layer_grads[i]
            )
    return n_blocks, losses, gradients


def _split_weights_by_layer(
    weights: np.ndarray, layers: Sequence[int]
) -> list[np.ndarray]:
    """Return per-layer views of the weights in MLlib's layout: one row per input, followed by a bias row."""
    ends = np.cumsum([(n_in + 1) * n_out for n_in, n_out in itertools.pairwise(layers)])
    return [
        part.reshape(-1, n_out)
        for part, n_out in zip(np.split(weights, ends[:-1]), layers[1:])
    ]


def _backpropagate(
    inputs: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    weights: list[np.ndarray],
    grads: list[np.ndarray],
) -> float:
    """Return a tile's weighted cross-entropy loss and accumulate its gradient into ``grads``."""
    activations = [inputs]
    for matrix in weights[:-1]:
        layer = np.empty((matrix.shape[1] + 1, len(targets)), np.float32)
        layer[-1] = 1
        hidden = np.matmul(matrix.T, activations[-1], out=layer[:-1])
        # Compute the sigmoid via tanh to avoid overflow.
        hidden *= 0.5
        np.tanh(hidden, out=hidden)
        hidden *= 0.5
        hidden += 0.5
        activations.append(layer)

    signs = 1.0 - 2.0 * targets
    neg_margins = signs * ((weights[-1][:, 1] - weights[-1][:, 0]) @ activations[-1])
    logit_grads = sample_weights * signs * (0.5 + 0.5 * np.tanh(0.5 * neg_margins))
    deltas = np.array([-logit_grads, logit_grads], np.float32)
    for depth in reversed(range(len(weights))):
        grads[depth] += activations[depth] @ deltas.T
        if depth:
            hidden = activations[depth][:-1]
            deltas = weights[depth][:-1] @ deltas
            deltas *= hidden
            deltas *= np.subtract(1, hidden, out=hidden)
    return sample_weights @ (
        np.maximum(neg_margins, 0) + np.log1p(np.exp(-np.abs(neg_margins)))
    )


def add_in_order(numbered: Iterable[tuple[int, tuple]]) -> tuple[np.ndarray, ...]:
    """Sum indexed results of :func:`compute_partition_gradients` in index order, so rounding is deterministic."""
    partials = [sums for _, sums in sorted(numbered, key=lambda pair: pair[0])]
    totals = tuple(values.astype(np.float64) for values in partials[0])
    for partial in partials[1:]:
        for total, values in zip(totals, partial):
            total += values
    return totals
