"""Tests for categorical encoding and min-max scaling."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import MinMaxScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array

from riskloom.operators import encoding, rollup
from riskloom.operators.encoding import FeatureTransform
from riskloom.schema import ColumnRoles
from riskloom.sources.tables import create_small_dataframe
from riskloom.sources.workspace import materialize
from tests import samples
from tests.compare import assert_same_rows

ROLES = ColumnRoles(categorical=("code",))


def make_customers_df(spark, rows):
    """Build a DataFrame from (code, stat_a, stat_b, weight) tuples, assigning sequential customer IDs."""
    rows_with_ids = [
        (f"{n:04}", [code], [float(a), float(b)], weight)
        for n, (code, a, b, weight) in enumerate(rows)
    ]
    return create_small_dataframe(
        spark,
        rows_with_ids,
        "customer_id string, last_codes array<string>, stats array<double>, n bigint",
    )


def vectors(transform, features_df):
    return [
        row.features
        for row in transform.apply(features_df).orderBy("customer_id").collect()
    ]


def test_codes_are_indexed_by_frequency_then_alphabetically_with_unseen_last(spark):
    transform = FeatureTransform.fit(
        make_customers_df(
            spark, [(code, 0, 0, 1) for code in ["2", "10", "3", "3", None]]
        ),
        ROLES,
    )
    test_df = make_customers_df(
        spark, [(code, 0, 0, 1) for code in ["3", "10", "2", "7", None]]
    )
    assert [vector[0] for vector in vectors(transform, test_df)] == [0, 1, 2, 3, 3]


def test_weights_change_category_ranking(spark):
    features_df = make_customers_df(
        spark, [("a", 0, 0, 1), ("a", 0, 0, 1), ("b", 0, 0, 3)]
    )
    assert [
        vector[0]
        for vector in vectors(
            FeatureTransform.fit(features_df, ROLES, weight="n"), features_df
        )
    ] == [1, 1, 0]


def test_scaling_is_unclipped_and_maps_constants_to_midpoint(spark):
    transform = FeatureTransform.fit(
        make_customers_df(spark, [("a", 0, 5, 1), ("a", 10, 5, 1)]), ROLES
    )
    test_df = make_customers_df(
        spark, [("a", 20, 9, 1), ("a", -10, 5, 1), ("a", 5, 5, 1)]
    )
    assert vectors(transform, test_df) == [
        pytest.approx([0, x, 0.5]) for x in (1.7, -0.7, 0.5)
    ]


def test_fit_on_empty_input_gives_null_ranges_and_default_vectors(spark):
    transform = FeatureTransform.fit(make_customers_df(spark, []), ROLES)
    assert [row.min_value for row in transform.ranges.collect()] == [None, None]
    assert vectors(transform, make_customers_df(spark, [("a", 1, 2, 1)])) == [
        [0, 0.5, 0.5]
    ]


@pytest.mark.usefixtures("as_at_scale")
def test_dictionaries_too_large_to_inline_are_joined(spark):
    codes = [str(n) for n in range(encoding.MAX_INLINE_CODES + 50)]
    transform = FeatureTransform.fit(
        make_customers_df(spark, [(code, 0, 0, 1) for code in [*codes, "99"]]), ROLES
    )
    ranked_codes = ["99", *sorted(set(codes) - {"99"})]
    test_df = make_customers_df(
        spark, [(code, 0, 0, 1) for code in [*ranked_codes, "unseen", None]]
    )
    assert [vector[0] for vector in vectors(transform, test_df)] == [
        *range(len(ranked_codes)),
        len(ranked_codes),
        len(ranked_codes),
    ]


def test_vectors_match_mllib_pipeline(spark):
    statements_df = samples.make_df(
        spark, samples.generate_narrow_dataset(60)[0], samples.NARROW_TYPES
    )
    roles = ColumnRoles.of(statements_df)
    features_df = materialize(rollup.build_customer_features(statements_df, roles))
    expanded_df = rollup.expand_feature_columns(
        features_df, roles, samples.NARROW_TYPES
    )
    is_train = "customer_id < 'c4'"
    stages = [
        StringIndexer(
            inputCols=roles.last_code_names, outputCols=["i", "j"], handleInvalid="keep"
        ),
        VectorAssembler(inputCols=roles.stat_names, outputCol="numbers"),
        MinMaxScaler(
            min=encoding.SCALED_MIN,
            max=encoding.SCALED_MAX,
            inputCol="numbers",
            outputCol="scaled",
        ),
        VectorAssembler(inputCols=["i", "j", "scaled"], outputCol="vector"),
    ]
    mllib_df = (
        Pipeline(stages=stages).fit(expanded_df.where(is_train)).transform(expanded_df)
    )
    assert_same_rows(
        FeatureTransform.fit(features_df.where(is_train), roles)
        .apply(features_df)
        .select("customer_id", "features"),
        mllib_df.select("customer_id", vector_to_array("vector").alias("features")),
    )


def test_saved_transform_can_be_overwritten_and_loaded(spark, tmp_path):
    codes = samples.EDGE_CASE_TEXT + samples.MULTILINE_TEXT
    features_df = make_customers_df(
        spark, [(code, n, 1, 1) for n, code in enumerate(codes)]
    )
    with pytest.raises(FileNotFoundError):
        FeatureTransform.load(spark, str(tmp_path))
    FeatureTransform.fit(features_df.limit(2), ROLES).save(str(tmp_path))
    transform = FeatureTransform.fit(features_df, ROLES)
    transform.save(str(tmp_path))
    loaded = FeatureTransform.load(spark, str(tmp_path))
    assert vectors(loaded, features_df) == vectors(transform, features_df)
    assert encoding.categorical_slots(loaded.apply(features_df)) == 1
