"""Backfill a streaming job from a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.functions.draws import assign_fold
from riskloom.operators.layout import repartition_small_scan
from riskloom.streaming.runner import StreamJob


def replay(
    df: DataFrame, id_column: str, job: StreamJob, n_chunks: int = 2
) -> DataFrame:
    """Write a DataFrame to a job's input directory in chunks, run the job on each, and return its result.

    The job stops after each chunk, so later chunks go through a restart from its checkpoint. Rows are assigned to
    chunks pseudo-randomly, since the jobs do not depend on arrival order.
    """
    source_df = repartition_small_scan(df, id_column)
    chunk_id_expr = assign_fold(id_column, n_chunks)
    for chunk_id in range(n_chunks):
        source_df.where(chunk_id_expr == chunk_id).write.parquet(
            job.inbox, mode="append"
        )
        job.catch_up()
    return job.result()
