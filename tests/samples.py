"""Small test datasets. All customers, statements and malformed CSV lines are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import UTC, date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskloom import schema

LABEL_TYPES = {"customer_id": "string", "target": "int"}
HEADER = ",".join(schema.LABELLED_TYPES)
NAN = float("nan")

# Values that differ only in case, whitespace or Unicode normalization, and values that require CSV quoting.
EDGE_CASE_TEXT = [
    "N",
    "n",
    " N",
    "N ",
    "É",
    "É",
    'W, "held"',
    '"',
    "a\\b\\",
    "#1",
    "\U0001f4b3",
    "ｎ",
]
MULTILINE_TEXT = ["two\nlines", "carriage\rreturn", "both\r\n", ""]

# Force small tables through the large-scale code paths: no broadcasts, many partitions and tiny Arrow batches.
LARGE_SCALE_CONFS = {
    "spark.riskloom.maxBroadcastBytes": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def to_arrow(rows: Iterable[Mapping], types: Mapping[str, str]) -> pa.Table:
    """Convert rows to an Arrow table, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in types.items()}),
    )


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], types: Mapping[str, str]
) -> DataFrame:
    return spark.createDataFrame(to_arrow(rows, types))


def write(path: Path, rows: Iterable[Mapping], types: Mapping[str, str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(rows, types), path)
    return str(path)


def csv_line(**fields: object) -> str:
    """Build a labelled CSV record from raw field values, leaving unspecified fields empty."""
    return ",".join(str(fields.get(name, "")) for name in schema.LABELLED_TYPES)


def examples(n_rows: int, seed: int, first_id: int = 0) -> list[dict]:
    """Generate examples with 11 categorical and 4 numeric features. The target depends on slot 11 and on slot 0 being 1."""
    rng = random.Random(seed)
    rows = []
    for example_id in range(first_id, first_id + n_rows):
        features = [float(rng.randrange(3)) for _ in range(11)] + [
            rng.random(),
            rng.random(),
            0.1,
            0.5,
        ]
        target = int(
            features[11] + 0.25 * (features[0] == 1) + rng.gauss(0, 0.08) > 0.8
        )
        rows.append(
            {
                "example_id": example_id,
                "customer_id": f"c{example_id}",
                "features": features,
                "target": target,
            }
        )
    return rows


NARROW_TYPES = {
    "statement_id": "bigint",
    "customer_id": "string",
    "s_2": "date",
    "p_1": "double",
    "b_1": "double",
    "b_30": "int",
    "d_63": "string",
}


def generate_narrow_dataset(
    n_customers: int, seed: int = 1, first: int = 0
) -> tuple[list[dict], list[dict]]:
    """Generate statements with four feature columns, and labels that can be predicted from ``p_1``."""
    rng = random.Random(seed)
    statements, labels = [], []
    for customer_index in range(first, first + n_customers):
        target = int(rng.random() < 0.3)
        labels.append({"customer_id": f"c{customer_index}", "target": target})
        statements += [
            {
                "statement_id": 7 * customer_index + month,
                "customer_id": f"c{customer_index}",
                "s_2": date(2022, month, 1),
                "p_1": round(rng.gauss(0.3 if target else 0.7, 0.12), 3),
                "b_1": rng.choice([None, 0.0, round(rng.random(), 3)]),
                "b_30": rng.choice([None, 0, 1, 2]),
                "d_63": rng.choice([None, "KA", "KB"]),
            }
            for month in range(1, rng.randint(3, 7))
        ]
    return statements, labels


def _generate_statement(
    rng: random.Random, statement_id: int, customer_id: str | None
) -> dict:
    row = {
        name: rng.choice([None, NAN, 0.0, -0.0, 0.1, rng.uniform(-1, 1)])
        for name in schema.CONTINUOUS
    }
    row |= {name: rng.choice([None, -1, 0, 2, 10]) for name in schema.CATEGORICAL}
    return row | {
        "statement_id": statement_id,
        "customer_id": customer_id,
        "s_2": rng.choice(
            [
                None,
                date(2022, 3, 31),
                date(2022, 4, 1),
                date(2022, 4, 2),
                date(2023, 1, 1),
            ]
        ),
        "r_28": 0.1,
        "d_134": None,
        "b_40": rng.uniform(90_000, 90_001),
        "d_63": rng.choice([None, "KA", *MULTILINE_TEXT]),
        "d_64": rng.choice([None, *EDGE_CASE_TEXT]),
    }


def _generate_extract_lines(rng: random.Random, customer_ids: list[str]) -> list[dict]:
    def make_record(**overrides: object) -> str:
        defaults = {
            name: rng.choice(["", "NaN", "-0.0", "1.5E-01", f"{rng.random():.3f}"])
            for name in schema.CONTINUOUS
        }
        defaults |= {
            "statement_id": rng.choice(["", *range(12)]),
            "customer_id": rng.choice(customer_ids),
            "s_2": rng.choice(["", "2021-01-31", "2020-02-29", "2021-06-01"]),
            "r_28": "0.1",
            "d_134": "",
            "target": rng.choice(["", "0", "1", '"+01"', "2"]),
        }
        return csv_line(**defaults | overrides)

    valid = [make_record() for _ in range(50)] + [
        make_record(
            p_1='"+.5"',
            p_2="5.",
            p_3='""',
            b_30="+01",
            b_38="-2147483648",
            d_64='"W, ""held"""',
        ),
        make_record(
            statement_id=2**63 - 1,
            b_1=2**64,
            d_63=" padded ",
            d_64='""""',
            d_66="0" * 30 + "7",
        ),
    ]
    invalid_values = {
        "p_1": ["1d", " 1", "1e", "Infinity", "nan", '"1,5"', "."],
        "b_30": ["2147483648", "1.0", "٣"],
    }
    invalid_values["s_2"] = ["2021-02-29", "2021-04-31", "2021-1-1", "2021-01-01T00:00"]
    malformed = [
        make_record(**{name: value})
        for name, values in invalid_values.items()
        for value in values
    ]
    malformed += [
        make_record(d_64=text) for text in ['"open', 'in"side', '"closed"after', "a,b"]
    ]
    malformed += [
        make_record(p_2="x", b_38="y"),
        make_record()[:40],
        ",".join(['"0"'] * 20_000),
        " ",
        HEADER.upper(),
    ]
    lines = [HEADER, "", *valid, *valid[:6], *malformed, HEADER]
    folders = [rng.choice(["train_small", "test_small"]) for _ in lines]
    return [
        {
            "line_id": line_id,
            "folder": folder,
            "file_name": f"{folder}-{line_id % 2}.csv",
            "line": line,
        }
        for line_id, (folder, line) in enumerate(zip(folders, lines))
    ]
