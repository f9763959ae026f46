"""Shuffle one small record (a posting) per word of a corpus, at a cost of a few bytes and nanoseconds each.

The overhead of one Spark row per word would exceed the cost of processing it. Postings are instead stored as the
columns of an integer matrix, and all postings from one block to one bucket are shuffled as one compressed batch.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from riskloom.llm import ragged
from riskloom.llm.words import mix_hash

POSTING_BATCH_SCHEMA = "bucket long, postings binary"

# With more buckets than this, the shuffle runs in multiple stages to avoid splitting a block into tiny batches.
FAN_OUT = 8192


@dataclass(frozen=True)
class Exchange:
    """A shuffle of postings with ``n_fields`` integers each, hash-partitioned into buckets by the first field."""

    n_fields: int
    n_buckets: int
    fan_out: int = FAN_OUT

    def send(self, postings: np.ndarray) -> pa.RecordBatch:
        """Encode a matrix with one column per posting as :data:`POSTING_BATCH_SCHEMA` rows. Must run inside a task."""
        return self._parcels(
            postings, self._spans()[0], TaskContext.get().partitionId()
        )

    def receive(
        self,
        batches: DataFrame,
        bucket_fn: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle ``batches`` and apply ``bucket_fn`` to each bucket's postings, whose order is not guaranteed."""
        for span in self._spans()[1:]:
            batches = batches.groupBy("bucket").applyInArrow(
                self._relay(span), POSTING_BATCH_SCHEMA
            )
        return batches.groupBy("bucket").applyInArrow(
            lambda group: pa.table(bucket_fn(self._open(group))), schema
        )

    def _spans(self) -> list[int]:
        """Return each stage's bucket range size. The key determines the range, and the source the bucket within it."""
        spans = [1]
        while (n_ranges := math.ceil(self.n_buckets / spans[0])) > self.fan_out:
            spans.insert(
                0, spans[0] * min(self.fan_out, math.ceil(n_ranges / self.fan_out))
            )
        return spans

    def _relay(self, span: int) -> Callable[[pa.Table], pa.Table]:
        return lambda group: pa.table(
            self._parcels(self._open(group), span, group["bucket"][0].as_py())
        )

    def _parcels(
        self, postings: np.ndarray, span: int, source_id: int
    ) -> pa.RecordBatch:
        """Group postings by bucket and compress them. Delta encoding and byte-plane splitting leave mostly zeros."""
        range_ids = mix_hash(postings[0].view(np.uint64)) % self.n_buckets // span
        range_ids = range_ids.astype(np.min_scalar_type(self.n_buckets // span))
        order = np.argsort(range_ids, kind="stable")
        bounds = ragged.run_bounds(range_ids[order])
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = []
        postings = np.ascontiguousarray(postings)
        for start, end in pairwise(bounds):
            deltas = postings.take(order[start:end], axis=1)
            deltas[1:, 1:] -= deltas[1:, :-1]
            payloads.append(
                compress(
                    deltas.view(np.uint8)
                    .reshape(self.n_fields, -1, 8)
                    .transpose(0, 2, 1)
                    .ravel()
                )
            )
        buckets = (
            range_ids[order[bounds[:-1]]].astype(np.int64) * span + source_id % span
        )
        return pa.record_batch(
            {"bucket": buckets, "postings": pa.array(payloads, pa.binary())}
        )

    def _open(self, group: pa.Table) -> np.ndarray:
        decompress = zstandard.ZstdDecompressor().decompress
        parts = []
        for payload in group["postings"].to_pylist():
            byte_planes = np.frombuffer(decompress(payload), np.uint8).reshape(
                self.n_fields, 8, -1
            )
            postings = byte_planes.transpose(0, 2, 1).copy().view(np.int64)[:, :, 0]
            np.cumsum(postings[1:], axis=1, out=postings[1:])
            parts.append(postings)
        return np.concatenate(parts, axis=1)
