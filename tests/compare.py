"""Test helpers for DuckDB reference queries, table comparison, brute-force metrics and output files."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TABLES = (
    "statements",
    "customer_labels",
    "statement_feed",
    "extract_lines",
    "train_vectors",
    "test_vectors",
    "model_scores",
)


def run_sql(sql: str, data_dir: str, tables: Sequence[str] = TABLES) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats may differ by 1e-9; null does not equal NaN."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def brute_force_auc(targets: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing every positive example with every negative one."""
    targets = np.asarray(targets)
    scores = np.asarray(scores)
    score_diffs = scores[targets == 1, None] - scores[None, targets == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2)


def read_report_lines(report_dir: Path) -> list[str]:
    """Read the lines of the single part file in a report directory."""
    (part_file,) = report_dir.glob("part-*")
    return part_file.read_text().splitlines()


def modification_times(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-float scalar columns first, then float columns, then list columns cast to strings."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_keys = {}
    for field in sorted(
        table.schema,
        key=lambda f: (pa.types.is_list(f.type), pa.types.is_floating(f.type)),
    ):
        values = table[field.name]
        if pa.types.is_list(field.type):
            list_array = values.combine_chunks()
            strings = list_array.values.cast(pa.string()).fill_null("")
            values = pc.binary_join(
                pa.ListArray.from_arrays(list_array.offsets, strings), ","
            )
        sort_keys[field.name] = values
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"lengths differ in {name}"
        _assert_same_values(name, actual.flatten(), expected.flatten())
        return
    if pa.types.is_timestamp(actual.type):
        expected = expected.cast(actual.type)
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    left, right = (
        values.drop_null().to_numpy(zero_copy_only=False)
        for values in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(left, right, rtol=1e-13, atol=1e-9, err_msg=name)
    else:
        np.testing.assert_array_equal(left, right, err_msg=name)
