"""Tests for strict modes, optional columns and fitted state. Malformed values are synthetic."""

from math import inf, nan

import pytest
from pyspark.errors import SparkRuntimeException

from phaseband.operators.cleaning import convert_bandwidth, format_times, split_features
from phaseband.operators.encoding import Categories, InputEncoder
from phaseband.operators.scaling import Scaler
from phaseband.plans.traffic.features import build_feature_table, encode_requests
from phaseband.sources.files import Document
from tests.support import assert_rows, append_parquet_file, make_df

SCHEMA_WITHOUT_APPLICATION = (
    "row_id bigint, signal_strength double, latency double, required_bandwidth double, "
    "allocated_bandwidth double"
)


@pytest.mark.parametrize(
    ("convert", "good", "bad"),
    [
        (convert_bandwidth, "5 Mbps", "1 Gbps"),
        (format_times, "1:2:3", "24:00:00"),
    ],
)
def test_strict_mode_reports_invalid_value_and_allows_nulls(spark, convert, good, bad):
    df = make_df(spark, [(1, good), (2, None), (3, bad)], "id bigint, cell string")
    valid_df = convert(df.filter("id < 3"), "id", "cell", strict=True)
    assert_rows(valid_df.select("id", "status"), [(1, "ok"), (2, "missing")])
    with pytest.raises(SparkRuntimeException, match=bad):
        convert(df, "id", "cell", strict=True).drop("status").collect()


def test_numeric_bandwidth_passes_through(spark):
    df = make_df(spark, [(1, 1.5), (2, nan)], "id bigint, cell double")
    assert_rows(
        convert_bandwidth(df, "id", "cell", strict=True),
        [(1, 1.5, "ok"), (2, None, "missing")],
    )


def test_features_follow_input_schema(spark, caplog):
    df = make_df(
        spark,
        [(1, "x", "500 Kbps", 3, "0")],
        "id bigint, a.b string, allocated_bandwidth string, n int, z string",
    )
    with caplog.at_level("INFO", "phaseband"):
        assert_rows(split_features(df, "id"), [(1, [0.0, 3.0, 0.0], 0.5, 1)])
    assert "a.b, n, z" in caplog.text


def test_z_scores_use_population_standard_deviation(spark):
    schema = "varied double, constant double, empty double"
    train_df = make_df(
        spark, [(1, 0.1, None), (2, 0.1, nan), (3, 0.1, inf), (nan, None, None)], schema
    )
    scaler = Scaler.fit_standard(train_df, train_df.columns)
    assert_rows(
        scaler.transform(make_df(spark, [(3, 2.1, 1)], schema)), [(1.5**0.5, 2.0, None)]
    )
    assert scaler.transform(train_df).first().constant == 0


def test_min_max_scaling_does_not_clip(spark):
    schema = "varied double, constant double, empty double"
    scaler = Scaler.fit_minmax(
        make_df(spark, [(1, 7, None), (3, 7, nan)], schema),
        ["varied", "constant", "empty"],
    )
    assert_rows(
        scaler.transform(make_df(spark, [(5, 7, 1)], schema)), [(2.0, 0.0, None)]
    )


def test_categories_are_sorted_by_code_point_with_nulls_last(spark):
    df = make_df(
        spark,
        [(value,) for value in ("b", None, "b", "a", "C", "")],
        "application_type string",
    )
    assert Categories.fit(df).values == ["", "C", "a", "b", None]


def test_rejects_high_cardinality_categorical_column(spark, monkeypatch):
    monkeypatch.setattr("phaseband.operators.encoding.MAX_CATEGORIES", 10)
    with pytest.raises(ValueError, match="more than 10 values"):
        Categories.fit(spark.range(11).selectExpr("string(id) AS application_type"))


def test_encoding_is_skipped_without_application_column(spark, tmp_path, caplog):
    traffic_path = append_parquet_file(
        tmp_path / "traffic",
        [(1, 1, 5, None, 2), (2, 3, 5, 4, nan)],
        SCHEMA_WITHOUT_APPLICATION,
    )
    features_df = build_feature_table(spark, traffic_path, f"{tmp_path}/out")
    assert_rows(features_df, [(1, [-1.0, 0.0, 0.0], 2.0), (2, [1.0, 0.0, 0.0], 0.0)])
    assert "encoding is skipped" in caplog.text
    encoder = InputEncoder.from_json(Document(spark, f"{tmp_path}/out/encoder").load())
    assert (encoder.scaler.centers, encoder.names()[-1]) == (
        [2, 5, 4],
        "required_bandwidth",
    )

    requests_path = append_parquet_file(
        tmp_path / "requests", [(9, None, "web", 1, 1, 1)], "traffic_requests"
    )
    assert_rows(
        encode_requests(spark, traffic_path, requests_path, f"{tmp_path}/out"),
        [(9, None, [])],
    )


def test_transform_skips_encoding_when_column_is_missing(spark, caplog):
    encoded_df = Categories("application_type", ["web", None]).transform(spark.range(1))
    assert_rows(encoded_df, [(0, None, [])])
    assert "encoding is skipped" in caplog.text
