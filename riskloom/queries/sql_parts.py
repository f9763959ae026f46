"""DuckDB SQL fragments shared by the ``*_SQL`` queries. They favour readability over performance."""

from __future__ import annotations

from collections.abc import Iterable

from riskloom.schema import (
    CATEGORICAL,
    CONTINUOUS,
    LABELLED_TYPES,
    TEXT_CATEGORICAL,
    ColumnRoles,
)


def string_list_literal(values: Iterable[str]) -> str:
    """Format strings as a DuckDB list literal."""
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


CONTINUOUS_NAMES = string_list_literal(CONTINUOUS)
CATEGORICAL_NAMES = string_list_literal(CATEGORICAL)
STAT_NAMES = string_list_literal(ColumnRoles(CONTINUOUS, CATEGORICAL).stat_names)

CONTINUOUS_VALUES = f"[{', '.join(CONTINUOUS)}]"
CATEGORICAL_VALUES = f"[{', '.join(f'{name}::VARCHAR' for name in CATEGORICAL)}]"
FILLED_CONTINUOUS_VALUES = (
    f"list_transform({CONTINUOUS_VALUES}, lambda x: if(x IS NULL OR isnan(x), 0, x))"
)
FILLED_CATEGORICAL_VALUES = "[{}]".format(
    ", ".join(
        name if name in TEXT_CATEGORICAL else f"coalesce({name}, 0)::VARCHAR"
        for name in CATEGORICAL
    )
)
PACKED_STATEMENT_COLUMNS = f"statement_id, customer_id, s_2, {CONTINUOUS_VALUES} AS measures, {CATEGORICAL_VALUES} AS codes"

ORDER_BY_LATEST = "ORDER BY s_2 DESC NULLS LAST, statement_id DESC"

CUSTOMER_SPLIT_EXPR = "if(('0x' || md5('split:2024:' || customer_id)[:8])::BIGINT < 0.8 * 4294967296, 'train', 'test')"

LABELS_CTE = """labels AS (
    SELECT customer_id, min(target) AS target FROM customer_labels
    WHERE customer_id IS NOT NULL AND target IN (0, 1)
    GROUP BY customer_id HAVING count(DISTINCT target) = 1
)"""

LATEST_MESSAGES_CTE = """messages AS (
    SELECT * FROM statement_feed
    QUALIFY row_number() OVER (PARTITION BY statement_id ORDER BY delivery_id DESC) = 1
)"""

MERGED_HISTORY_CTE = f"""{LATEST_MESSAGES_CTE}, merged AS (
    SELECT * EXCLUDE (received_at) FROM messages
    UNION ALL BY NAME
    SELECT * FROM statements ANTI JOIN messages USING (statement_id)
)"""

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

# Defines ``records`` (parsed lines), ``cells`` (per-field type checks) and ``loaded`` (valid, typed records).
CSV_RECORDS_CTE = rf"""records AS (
    SELECT line_id, folder, file_name,
        CASE WHEN regexp_full_match(line, '(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*') THEN list_transform(
            regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        ) END AS fields
    FROM extract_lines WHERE line NOT IN ('', '{",".join(LABELLED_TYPES)}')
), raw_cells AS (
    SELECT line_id, folder, unnest(fields) AS field, generate_subscripts(fields, 1) AS i,
        unnest({string_list_literal(LABELLED_TYPES)}) AS column_name, unnest({string_list_literal(LABELLED_TYPES.values())}) AS declared
    FROM records WHERE len(fields) = {len(LABELLED_TYPES)}
), cells AS (
    SELECT *,
        regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS INTEGER) IS NOT NULL AS is_int,
        regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS BIGINT) IS NOT NULL AS is_bigint,
        regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN') AS is_double,
        regexp_full_match(field, '\d\d\d\d-\d\d-\d\d') AND try_cast(field AS DATE) IS NOT NULL AS is_date,
        field <> '' AND NOT CASE declared WHEN 'int' THEN is_int WHEN 'bigint' THEN is_bigint
            WHEN 'double' THEN is_double WHEN 'date' THEN is_date ELSE true END AS is_misfit
    FROM raw_cells
), well_formed AS MATERIALIZED (
    SELECT line_id, folder, file_name, list_transform(fields, lambda field: nullif(field, '')) AS fields
    FROM records WHERE line_id IN (SELECT line_id FROM cells GROUP BY line_id HAVING NOT bool_or(is_misfit))
), loaded AS (
    SELECT line_id, folder, file_name,
        {", ".join(f"fields[{i}]::{dtype} AS {name}" for i, (name, dtype) in enumerate(LABELLED_TYPES.items(), 1))}
    FROM well_formed
)"""


def build_rollup_ctes(source_table: str, split: str = "'train'") -> str:
    """Build the ``measure_stats``, ``code_stats`` and ``features`` CTEs, aggregated by split and customer."""
    return f"""filled AS (
    SELECT {split} AS split, customer_id, {FILLED_CONTINUOUS_VALUES} AS measures, {FILLED_CATEGORICAL_VALUES} AS codes,
        row_number() OVER (PARTITION BY {split}, customer_id {ORDER_BY_LATEST}) = 1 AS is_last
    FROM {source_table} WHERE customer_id IS NOT NULL
), measure_stats AS (
    SELECT split, customer_id, i, count(*) AS n_rows,
        if(min(x) = max(x), min(x), favg(x)) AS mean_value, if(min(x) = max(x), 0, stddev_samp(x)) AS std_value,
        min(x) AS min_value, max(x) AS max_value, max(x) FILTER (is_last) AS last_value
    FROM (SELECT split, customer_id, is_last, unnest(measures) AS x, generate_subscripts(measures, 1) AS i FROM filled)
    GROUP BY ALL
), code_stats AS (
    SELECT split, customer_id, i, count(*) AS n_rows,
        count(x) AS n_values, max(x) FILTER (is_last) AS last_code, count(DISTINCT x) AS n_unique
    FROM (SELECT split, customer_id, is_last, unnest(codes) AS x, generate_subscripts(codes, 1) AS i FROM filled)
    GROUP BY ALL
), features AS (
    SELECT split, customer_id, n_rows, of_measures || of_codes AS stats, last_codes
    FROM (
        SELECT split, customer_id, n_rows,
            flatten(list([mean_value, std_value, min_value, max_value, last_value] ORDER BY i)) AS of_measures
        FROM measure_stats GROUP BY ALL
    ) JOIN (
        SELECT split, customer_id, flatten(list([n_values, n_unique] ORDER BY i))::DOUBLE[] AS of_codes,
            list(last_code ORDER BY i) AS last_codes
        FROM code_stats GROUP BY ALL
    ) USING (split, customer_id)
)"""


def encode(weight: str = "1") -> str:
    """Build CTEs that fit ``dictionaries`` and ``ranges`` on the train split and encode all splits as ``vectors``.

    Must follow the CTEs from :func:`build_rollup_ctes`.
    """
    return f"""dictionaries AS (
    SELECT i, last_code, sum({weight})::BIGINT AS n_customers,
        (row_number() OVER (PARTITION BY i ORDER BY sum({weight}) DESC, last_code) - 1)::INTEGER AS code_index
    FROM code_stats WHERE split = 'train' AND last_code IS NOT NULL GROUP BY i, last_code
), indexed AS (
    SELECT split, customer_id, i, last_code, code_index IS NOT NULL AS known,
        coalesce(code_index, n_codes, 0)::INTEGER AS code_index
    FROM code_stats
    LEFT JOIN dictionaries USING (i, last_code)
    LEFT JOIN (SELECT i, count(*) AS n_codes FROM dictionaries GROUP BY i) USING (i)
), stats AS (
    SELECT split, customer_id, unnest(stats) AS x, generate_subscripts(stats, 1) AS i FROM features
), ranges AS (
    SELECT i, min(x) AS min_value, max(x) AS max_value FROM stats WHERE split = 'train' GROUP BY i
), vectors AS (
    SELECT split, customer_id, list(x ORDER BY i) AS features FROM (
        SELECT split, customer_id, i, code_index::DOUBLE AS x FROM indexed
        UNION ALL
        SELECT split, customer_id, i + {len(CATEGORICAL)},
            if(min_value < max_value, 0.1 + 0.8 * (x - min_value) / (max_value - min_value), 0.5)
        FROM stats LEFT JOIN ranges USING (i)
    ) GROUP BY ALL
)"""


PREDICTIONS_CTE = """predictions AS (
    SELECT DISTINCT * FROM model_scores WHERE target IN (0, 1) AND prediction IN (0, 1)
)"""

VOTES_CTE = """ballots AS (
    SELECT customer_id, model, prediction AS vote, scored_at FROM model_scores
    WHERE customer_id IS NOT NULL AND prediction IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY customer_id, model ORDER BY scored_at DESC, score_id DESC) = 1
), votes AS (
    SELECT * FROM ballots
    WHERE model IN ('boosted_trees', 'linear_svm', 'logistic', 'decision_tree', 'random_forest')
)"""

CONFUSION_COUNTS = """
    count(*) FILTER (target = 0 AND prediction = 0) AS tn, count(*) FILTER (target = 0 AND prediction = 1) AS fp,
    count(*) FILTER (target = 1 AND prediction = 0) AS fn, count(*) FILTER (target = 1 AND prediction = 1) AS tp"""

ACCURACY = "(tn + tp) / (tn + fp + fn + tp) AS accuracy"

WEIGHTED_F1 = """(
        coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0) * (tn + fp)
        + coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) * (tp + fn)
    ) / (tn + fp + fn + tp) AS weighted_f1"""

CLASSIFICATION_METRICS = f"""{CONFUSION_COUNTS}, {ACCURACY},
    coalesce(tn / nullif(tn + fn, 0), 0) AS precision_0, coalesce(tn / nullif(tn + fp, 0), 0) AS recall_0,
    {WEIGHTED_F1}"""


def build_auc_cte(scores_table: str, group_cols: str) -> str:
    """Build the ``areas`` CTE: ROC AUC per group from ``target`` and ``score``, using the Mann-Whitney formula."""
    return f"""areas AS (
    SELECT {group_cols}, count(*) FILTER (target = 1) AS n_positive, count(*) FILTER (target = 0) AS n_negative,
        (sum(mid_rank) FILTER (target = 1) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS auc
    FROM (
        SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
        FROM {scores_table} WHERE NOT isnan(score) WINDOW by_score AS (PARTITION BY {group_cols} ORDER BY score)
    ) GROUP BY {group_cols}
)"""
