"""Array expressions over many columns, each built from one SQL string rather than one JVM call per column."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.schema import quoted


def _typed_array(elements: Iterable[str], element_type: str) -> Column:
    return F.expr(f"CAST(array({', '.join(elements)}) AS array<{element_type}>)")


def number_array(columns: Iterable[str]) -> Column:
    """The values of numeric columns as ``array<double>``, with nulls in place."""
    return _typed_array(map(quoted, columns), "double")


def string_array(columns: Iterable[str]) -> Column:
    """Combine columns into an ``array<string>``, preserving nulls."""
    return _typed_array(
        (f"CAST({quoted(name)} AS string)" for name in columns), "string"
    )


def double_array_literal(values: Iterable[float]) -> Column:
    """A literal ``array<double>`` of finite numbers."""
    return _typed_array((f"{float(value)!r}D" for value in values), "double")


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal. JSON handles escaping, and Spark parses it once during query planning."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def name_at(names: Iterable[str], index: Column) -> Column:
    """Return the element of ``names`` at a zero-based index."""
    return F.get(string_array_literal(names), index)
