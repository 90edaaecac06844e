import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from cohortspark.domain import INTERACTIONS, MARKERS, NUMERIC_COLUMNS
from cohortspark.models.encoding import Features
from cohortspark.models.logistic import LogisticRegression
from cohortspark.models.stages import (
    Classifier,
    MedianImputer,
    ModeImputer,
    OneHotEncoder,
    Preprocessor,
    StandardScaler,
)
from cohortspark.models.trees import BoostedTrees
from cohortspark.queries.features import impute_median_approx
from cohortspark.runtime import create_local_dataframe
from cohortspark.sources.tables import read_table
from tests import brute_force

SCHEMA = "call string, code int, no_call string, size double, constant double, no_size double"
CATEGORIES = ("call", "code", "no_call")
SIZES = ("size", "constant", "no_size")


@pytest.fixture
def train(spark):
    rows = [
        ("WT", 10, None, 1.0, 0.1, None),
        ("M", 9, None, 2.0, 0.1, math.nan),
        ("WT", 10, None, 3.0, 0.1, math.inf),
        ("M", 9, None, 10.0, None, None),
        (None, None, None, math.nan, 0.1, None),
    ]
    return create_local_dataframe(spark, rows, SCHEMA)


@pytest.fixture
def new(spark):
    return create_local_dataframe(
        spark, [(None,) * 6, ("FAIL", 10, "x", -math.inf, 2.1, 5.0)], SCHEMA
    )


def test_mode_imputer_breaks_ties_by_smallest_value_in_native_type_order(train, new):
    imputed_df = ModeImputer(CATEGORIES).fit(train).transform(new)
    assert [row[:3] for row in imputed_df.collect()] == [
        ("M", 9, None),
        ("FAIL", 10, "x"),
    ]


def test_median_imputer_uses_interpolated_median(train, new):
    imputed_df = (
        MedianImputer(SIZES).fit(train).transform(new).select(*SIZES, "no_size_filled")
    )
    assert list(map(tuple, imputed_df.collect())) == [
        (2.5, 0.1, None, True),
        (2.5, 2.1, 5.0, False),
    ]


def test_scaler_fits_on_imputed_values_and_only_centers_constant_columns(train, new):
    scaler = StandardScaler(SIZES).fit(train)
    assert scaler.learned["size"][1:] == pytest.approx((2.5, 3.7, 3.218695))
    assert [row[4:] for row in scaler.transform(new).collect()] == [
        (0.0, None),
        (2.0, None),
    ]


def test_one_hot_encoder_maps_null_and_unseen_values_to_zeros(train, new):
    encoded_df = (
        OneHotEncoder(CATEGORIES)
        .fit(train)
        .transform(new)
        .select("indicators", "n_unseen")
    )
    assert list(map(tuple, encoded_df.collect())) == [
        ([0, 0, 0, 0], 0),
        ([0, 0, 0, 1], 2),
    ]


def test_preprocessor_excludes_all_missing_columns_from_features(train, new):
    preprocessor = Preprocessor(Features(CATEGORIES, SIZES)).fit(train)
    assert preprocessor.encoder.names == [
        "size",
        "constant",
        "call=M",
        "call=WT",
        "code=9",
        "code=10",
    ]
    assert [row.features[1:] for row in preprocessor.transform(new).collect()] == [
        [0, 1, 0, 1, 0],
        [2, 0, 0, 0, 1],
    ]


def test_python_encoding_matches_jvm_encoding(spark, odd_tables):
    features = Features(MARKERS, NUMERIC_COLUMNS, INTERACTIONS)
    intake_df = read_table(spark, odd_tables, "intake_cases")
    preprocessor = Preprocessor(features).fit(
        read_table(spark, odd_tables, "cohort_cases")
    )
    table = (
        preprocessor.transform(intake_df)
        .select("features", *features.readable(intake_df))
        .toArrow()
    )
    assert (
        preprocessor.encoder.inputs(table).dense(np.arange(len(table))).tolist()
        == table["features"].to_pylist()
    )


def test_one_hot_encoding_handles_high_cardinality(spark):
    df = spark.range(5_000).selectExpr("id", "string(id % 2) AS parity")
    sample_df = df.where("id % 499 = 0 OR id = 4999")
    encoded_df = OneHotEncoder(df.columns).fit(df).transform(sample_df)
    for row in (
        Preprocessor(Features(("id", "parity"))).fit(df).transform(encoded_df).collect()
    ):
        assert row.indicators == row.features and (len(row.features), row.n_unseen) == (
            5_002,
            0,
        )
        assert np.flatnonzero(row.features).tolist() == [row.id, 5_000 + row.id % 2]


def test_pipeline_model_save_load_round_trip(train, new, tmp_path):
    features = Features(CATEGORIES, SIZES)
    stages = [
        ModeImputer(CATEGORIES),
        MedianImputer(SIZES),
        StandardScaler(SIZES),
        OneHotEncoder(CATEGORIES),
    ]
    stages += [Preprocessor(features), Classifier(BoostedTrees(trees=3), features)]
    model = Pipeline(stages=stages).fit(train.selectExpr("*", "int(size > 2) AS label"))
    model.save(f"{tmp_path}/pipeline")
    assert (
        PipelineModel.load(f"{tmp_path}/pipeline").transform(new).collect()
        == model.transform(new).collect()
    )


def test_rejects_column_exceeding_max_categories(spark):
    with pytest.raises(Exception, match="id has more than 5 categories"):
        Preprocessor(Features(("id",), max_categories=5)).fit(spark.range(6))


def test_rejects_reserved_feature_name():
    with pytest.raises(ValueError, match="Rename weight"):
        Features(numeric=("height", "weight"))


def test_sample_weight_of_two_matches_duplicated_row(spark):
    rows = [("a", 0, 1.0), ("a", 1, 2.0), ("b", 0, 2.0), ("b", 1, 1.0)]
    df = create_local_dataframe(spark, rows, "x string, label int, w double")
    weighted_model = Classifier(LogisticRegression(), Features(("x",)), weight="w").fit(
        df
    )
    oversampled_model = Classifier(LogisticRegression(), Features(("x",))).fit(
        df.union(df.where("w = 2"))
    )
    np.testing.assert_allclose(
        weighted_model.transform(df).toPandas().score,
        oversampled_model.transform(df).toPandas().score,
    )


@pytest.mark.parametrize("source", ["tables", "odd_tables"])
def test_imputes_missing_values_with_approximate_median(spark, request, source):
    data_dir = request.getfixturevalue(source)
    intake_pdf = (
        brute_force.read_cases(data_dir, "intake_cases")
        .drop_duplicates("intake_id")
        .sort_values("intake_id")
    )
    imputed_pdf = (
        impute_median_approx(spark, data_dir).toPandas().sort_values("intake_id")
    )
    for column, flag_column in zip(NUMERIC_COLUMNS, ["age_filled", "nodes_filled"]):
        train_values = brute_force.read_cases(data_dir)[column].to_numpy(dtype=float)
        intake_values = intake_pdf[column].to_numpy(dtype=float)
        train_values = train_values[np.isfinite(train_values)]
        is_missing = ~np.isfinite(intake_values)
        (fill_value,) = set(imputed_pdf[column][is_missing])

        assert list(imputed_pdf[flag_column]) == list(is_missing)
        assert list(imputed_pdf[column][~is_missing]) == list(
            intake_values[~is_missing]
        )
        assert (
            max((train_values < fill_value).mean(), (train_values > fill_value).mean())
            <= 0.501
        )
