"""Column names, types and roles shared by all jobs."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

# Categorical statement columns, in table order. Two are strings and the rest are integers.
CATEGORICAL = (
    "b_30",
    "b_38",
    "d_114",
    "d_116",
    "d_117",
    "d_120",
    "d_126",
    "d_63",
    "d_64",
    "d_66",
    "d_68",
)
TEXT_CATEGORICAL = ("d_63", "d_64")

# Inclusive range of numeric suffixes for each column prefix: payment, balance, spend, risk and delinquency.
_CONTINUOUS_COLUMN_RANGES = {
    "p": (1, 3),
    "b": (1, 40),
    "s": (3, 23),
    "r": (1, 28),
    "d": (39, 134),
}
CONTINUOUS = tuple(
    f"{prefix}_{number}"
    for prefix, (first, last) in _CONTINUOUS_COLUMN_RANGES.items()
    for number in range(first, last + 1)
    if f"{prefix}_{number}" not in CATEGORICAL
)

# Statement metadata columns, which are never used as features.
METADATA_COLUMN_ROLES = {
    "statement_id": "row_id",
    "customer_id": "key",
    "s_2": "date",
    "target": "label",
    "delivery_id": "delivery",
    "received_at": "delivery",
}

# A customer's statements are sorted by date (nulls first), then by load order.
HISTORY_ORDER = ("s_2", "statement_id")

CONTINUOUS_STATS = ("mean", "std", "min", "max", "last")
CATEGORICAL_STATS = ("count", "nunique")

STATEMENT_TYPES = {
    "statement_id": "bigint",
    "customer_id": "string",
    "s_2": "date",
    **dict.fromkeys(CONTINUOUS, "double"),
    **{name: "string" if name in TEXT_CATEGORICAL else "int" for name in CATEGORICAL},
}
LABELLED_TYPES = {**STATEMENT_TYPES, "target": "int"}
FEED_TYPES = {"delivery_id": "bigint", "received_at": "timestamp", **STATEMENT_TYPES}
LINE_TYPES = {
    "line_id": "bigint",
    "folder": "string",
    "file_name": "string",
    "line": "string",
}
EXAMPLE_TYPES = {
    "example_id": "bigint",
    "customer_id": "string",
    "features": "array<double>",
    "target": "int",
}
SCORE_LOG_TYPES = {
    "score_id": "bigint",
    "customer_id": "string",
    "model": "string",
    "scored_at": "timestamp",
    "target": "int",
    "prediction": "double",
    "raw_score": "double",
    "probability": "double",
}


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )


def get_column_role(name: str, categorical: Collection[str] = CATEGORICAL) -> str:
    """Return a column's role. Columns that are neither metadata nor categorical are treated as continuous."""
    return METADATA_COLUMN_ROLES.get(
        name, "categorical" if name in categorical else "continuous"
    )


def numeric_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in ``columns`` that have a numeric type in ``df``."""
    numeric_names = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    return [name for name in columns if name in numeric_names]


@dataclass(frozen=True)
class ColumnRoles:
    """The feature columns of a statement history table, and the feature vector layout derived from them."""

    continuous: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, statements: DataFrame, categorical: Collection[str] = CATEGORICAL
    ) -> ColumnRoles:
        """Infer column roles from the schema, raising ``TypeError`` if a continuous column is not numeric."""
        categorical = {name.lower() for name in categorical}
        roles = {
            name: get_column_role(name, categorical) for name in statements.columns
        }
        continuous = tuple(name for name, role in roles.items() if role == "continuous")
        non_numeric = sorted(
            set(continuous) - set(numeric_columns(statements, continuous))
        )
        if non_numeric:
            raise TypeError(
                f"continuous columns must be numeric, but these are not: {', '.join(non_numeric)}"
            )
        return cls(
            continuous,
            tuple(name for name, role in roles.items() if role == "categorical"),
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """All feature columns."""
        return self.continuous + self.categorical

    @property
    def stat_names(self) -> list[str]:
        """Names of a customer's numeric features, in the order of the ``stats`` array."""
        continuous_names = [
            f"{name}_{stat}" for name in self.continuous for stat in CONTINUOUS_STATS
        ]
        return continuous_names + [
            f"{name}_{stat}" for name in self.categorical for stat in CATEGORICAL_STATS
        ]

    @property
    def last_code_names(self) -> list[str]:
        """Names of a customer's categorical features, in the order of the ``last_codes`` array."""
        return [f"{name}_last" for name in self.categorical]

    @property
    def slot_names(self) -> list[str]:
        """Feature names in vector order: category indexes first, then the scaled statistics."""
        return self.last_code_names + self.stat_names
