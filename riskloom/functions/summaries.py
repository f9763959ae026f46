"""Arrow kernel that aggregates each run of consecutive rows for a customer into one summary.

A row is either a single statement, with empty ``stats``, or a summary of several. Summaries can be merged with
statements and with each other, which lets Spark pre-aggregate before the shuffle and lets a stream update stored
features incrementally. ``n_rows`` and the columns in ``SUMMARY_ARRAY_TYPES`` are aggregated; every other column
takes its value from the run's last row.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SUMMARY_ARRAY_TYPES = {
    "stats": "array<double>",
    "n_observed": "array<bigint>",
    "code_counts": "array<struct<position: bigint, code: string, n: bigint>>",
}

# Mean, standard deviation, min, max and last value per measure; count and distinct count per categorical code.
_STATS_PER_MEASURE = 5
_STATS_PER_CODE = 2

# Limits the working matrices to a few megabytes, regardless of the session's Arrow batch size.
_CHUNK_ROWS = 2048

# Cumulative aggregation rereads each row for every later run of its key, so it uses smaller chunks.
_RUNNING_ROWS = 128

# Unsorted input is sorted in windows of about this many rows.
_WINDOW_ROWS = 16_384

# Compressed output beyond this size spills to a task-local temporary file.
_MAX_BUFFER_BYTES = 64 * 2**20


class _CustomerRuns:
    """Row indices for runs of consecutive rows that belong to the same customer."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self.last_rows = np.cumsum(lengths) - 1
        self.of_row = np.repeat(np.arange(len(lengths)), lengths)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce each run's rows with ``ufunc``. Batching equal-length runs is several times faster than reduceat."""
        reduced = np.empty((len(self.lengths), *values.shape[1:]), values.dtype)
        for length in np.unique(self.lengths):
            mask = self.lengths == length
            reduced[mask] = ufunc.reduce(
                values[self.last_rows[mask] - np.arange(length)[:, None]]
            )
        return reduced


def aggregate_sorted(
    batches: Iterable[pa.RecordBatch], fill: bool, min_run: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate rows sorted by customer and then by time, using constant memory regardless of run length.

    Runs of fewer than ``min_run`` statements may pass through unaggregated. With ``fill``, missing measures count as 0.
    """
    pending = []
    for batch in batches:
        for offset in range(0, len(batch), _CHUNK_ROWS):
            chunk = pa.concat_batches([*pending, batch.slice(offset, _CHUNK_ROWS)])
            runs = _CustomerRuns(
                np.diff(
                    pc.run_end_encode(chunk["customer_id"]).run_ends.to_numpy(),
                    prepend=0,
                )
            )
            should_aggregate = (
                runs.reduce(np.add, chunk["n_rows"].to_numpy()) >= min_run
            )
            # The last run may continue in the next chunk, so always aggregate it and carry it over.
            should_aggregate[-1] = True
            if not should_aggregate.all():
                yield chunk.filter(~should_aggregate[runs.of_row])
                chunk = chunk.filter(should_aggregate[runs.of_row])
                runs = _CustomerRuns(runs.lengths[should_aggregate])
            aggregated = _aggregate_runs(chunk, runs, fill)
            if len(aggregated) > 1:
                yield aggregated[:-1]
            pending = [aggregated[-1:]]
    yield from pending


def aggregate_unsorted(
    batches: Iterable[pa.RecordBatch], order: Sequence[str], fill: bool, min_run: int
) -> Iterator[pa.RecordBatch]:
    """Sort each window of rows and apply :func:`aggregate_sorted`. A customer may have several partial summaries."""
    sort_keys = [(name, "ascending") for name in ("customer_id", *order)]
    for window in _iter_windows(batches):
        indices = pc.sort_indices(window, sort_keys, null_placement="at_start")
        chunks = (
            window.take(indices.slice(offset, _CHUNK_ROWS))
            for offset in range(0, len(window), _CHUNK_ROWS)
        )
        yield from aggregate_sorted(chunks, fill, min_run)


def aggregate_cumulative(
    batches: Iterable[pa.RecordBatch], key: str, fill: bool
) -> Iterator[pa.RecordBatch]:
    """Aggregate each ``customer_id`` run together with all preceding rows that have the same ``key``.

    Rows must be sorted by that key and then by time. Short histories are recomputed from their statements each time,
    so rounding matches :func:`aggregate_sorted` and a value at a tree's split threshold takes the same branch. Long
    histories are updated incrementally from their summary, which keeps the runtime linear.
    """
    history, pending = [], []
    for batch in batches:
        for offset in range(0, len(batch), _RUNNING_ROWS):
            rows = pa.concat_batches([*history, batch.slice(offset, _RUNNING_ROWS)])
            ends, key_ends = (
                pc.run_end_encode(rows[name]).run_ends.to_numpy()
                for name in ("customer_id", key)
            )
            ends = ends[ends >= sum(map(len, history))]
            starts = np.append(0, key_ends)[np.searchsorted(key_ends, ends)]
            runs = _CustomerRuns(ends - starts)
            indices = (
                np.arange(len(runs.of_row)) + (ends - 1 - runs.last_rows)[runs.of_row]
            )
            aggregated = _aggregate_runs(rows.take(indices), runs, fill)
            if len(aggregated) > 1:
                yield aggregated[:-1]
            pending = [aggregated[-1:]]
            history = (
                [rows.slice(starts[-1])]
                if runs.lengths[-1] <= _RUNNING_ROWS
                else pending
            )
    yield from pending


def buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer all batches and yield them only after the input is exhausted.

    A task's input and output share one socket, which can deadlock if both directions fill up at once.
    """
    batches = iter(batches)
    if (first := next(batches, None)) is None:
        return
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with tempfile.SpooledTemporaryFile(_MAX_BUFFER_BYTES) as buffer:
        with pa.ipc.new_stream(buffer, first.schema, options=options) as writer:
            writer.write_batch(first)
            for batch in batches:
                writer.write_batch(batch)
        buffer.seek(0)
        yield from pa.ipc.open_stream(
            buffer, options=pa.ipc.IpcReadOptions(use_threads=False)
        )


def _iter_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, n_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        n_rows += len(batch)
        if n_rows >= _WINDOW_ROWS:
            window = pa.concat_batches(buffered)
            buffered = []
            n_rows = 0
            yield window
    if n_rows:
        yield pa.concat_batches(buffered)


def _aggregate_runs(
    rows: pa.RecordBatch, runs: _CustomerRuns, fill: bool
) -> pa.RecordBatch:
    is_summary = pc.list_value_length(rows["stats"]).to_numpy() > 0
    n_observed, measure_stats = _aggregate_measures(rows, runs, is_summary, fill)
    code_counts, code_stats = _aggregate_codes(rows, runs, is_summary)
    summary = {
        "n_rows": pa.array(runs.reduce(np.add, rows["n_rows"].to_numpy())),
        "stats": _to_list_array(np.hstack([measure_stats, code_stats])),
        "n_observed": _to_list_array(n_observed.astype(np.int64)),
        "code_counts": code_counts,
    }
    columns = [
        summary[name] if name in summary else rows[name].take(runs.last_rows)
        for name in rows.schema.names
    ]
    return pa.record_batch(columns, schema=rows.schema)


def _aggregate_measures(
    rows: pa.RecordBatch, runs: _CustomerRuns, is_summary: np.ndarray, fill: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Merge counts, means and squared deviations using the parallel algorithm of Chan, Golub and LeVeque (1979)."""
    values = _flatten_to_numpy(rows["measures"]).reshape(len(rows), -1)
    missing = np.isnan(values)
    shape = (is_summary.sum(), values.shape[1])
    if fill:
        values[missing] = 0
        counts = rows["n_rows"].to_numpy().astype(float)[:, None]
    else:
        counts = 1.0 - missing
        counts[is_summary] = _flatten_to_numpy(rows["n_observed"]).reshape(shape)
    n_measure_stats = shape[1] * _STATS_PER_MEASURE
    n_code_stats = len(rows["last_codes"][0]) * _STATS_PER_CODE
    partial_stats = _flatten_to_numpy(rows["stats"]).reshape(
        shape[0], n_measure_stats + n_code_stats
    )
    means, stds, mins, maxes = (
        partial_stats[:, stat:n_measure_stats:_STATS_PER_MEASURE] for stat in range(4)
    )

    # A single statement's value is its own min, max and mean, so only summary rows are overwritten between steps.
    last = values[runs.last_rows]
    values[is_summary] = mins
    minimum = runs.reduce(np.fmin, values)
    values[is_summary] = maxes
    maximum = runs.reduce(np.fmax, values)
    values[missing] = 0
    values[is_summary] = means
    count = runs.reduce(np.add, counts)
    # Rounding error must not give a constant column nonzero variance, which min-max scaling would stretch to full range.
    mean = np.where(
        minimum == maximum,
        minimum,
        runs.reduce(np.add, counts * values) / np.maximum(count, 1),
    )
    squared_deviations = counts * (values - mean[runs.of_row]) ** 2
    squared_deviations[is_summary] += stds**2 * (counts[is_summary] - 1)
    std = np.sqrt(runs.reduce(np.add, squared_deviations) / np.maximum(count - 1, 1))
    return np.broadcast_to(count, mean.shape), np.stack(
        [mean, std, minimum, maximum, last], axis=2
    ).reshape(len(mean), -1)


def _aggregate_codes(
    rows: pa.RecordBatch, runs: _CustomerRuns, is_summary: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Count the occurrences of each categorical code. A run stores one entry per distinct code, not per statement."""
    n_runs = len(runs.lengths)
    width = len(rows["last_codes"][0])
    statement_indices = np.flatnonzero(~is_summary)
    statement_counts = pa.table(
        {
            "position": np.tile(np.arange(width), len(statement_indices)),
            "code": rows["last_codes"].take(statement_indices).flatten(),
            "n": np.ones(len(statement_indices) * width, np.int64),
            "run": np.repeat(runs.of_row[statement_indices], width),
        }
    )
    run_ids = runs.of_row[pc.list_parent_indices(rows["code_counts"]).to_numpy()]
    summary_counts = pa.table(
        [*rows["code_counts"].flatten().flatten(), run_ids],
        names=statement_counts.column_names,
    )
    entries = pa.concat_tables([statement_counts, summary_counts]).drop_null()
    totals = entries.group_by(["run", "position", "code"], use_threads=False).aggregate(
        [("n", "sum")]
    )
    run, position, code, n = (
        column.combine_chunks() for column in totals.sort_by("run").columns
    )

    flat_index = run.to_numpy() * width + position.to_numpy()
    stats = np.stack(
        [
            np.bincount(flat_index, weights, n_runs * width)
            for weights in (n.to_numpy(), None)
        ],
        axis=1,
    )
    offsets = np.searchsorted(run.to_numpy(), np.arange(n_runs + 1)).astype(np.int32)
    counts = pa.StructArray.from_arrays(
        [position, code, n], names=["position", "code", "n"]
    )
    return pa.ListArray.from_arrays(offsets, counts), stats.reshape(n_runs, -1)


def _flatten_to_numpy(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy(zero_copy_only=False, writable=True)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
