"""Queries that parse raw measurement strings into numbers and times."""

from pyspark.sql import DataFrame, SparkSession

from phaseband.operators.cleaning import (
    profile_cell_quality,
    convert_bandwidth,
    format_times,
    split_features,
    cast_to_double,
)
from phaseband.sources.schemas import APPLICATION
from phaseband.sources.tables import load, read_table, get_table_path


def bandwidth_to_mbps(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Convert required bandwidth to Mbps. Flag unsupported units, or raise if ``strict``."""
    return convert_bandwidth(
        _read_raw_table(spark, folder), "row_id", "required_bandwidth", strict
    )


def time_of_day_format(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Zero-pad times of day. Flag invalid values, or raise if ``strict``."""
    return format_times(
        load(spark, folder, "traffic_text"), "row_id", "time_of_day", strict
    )


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Cast all non-key columns to double, returning null for non-numeric values."""
    return cast_to_double(load(spark, folder, "traffic_text"), ["row_id"])


def feature_label_split(spark: SparkSession, folder: str) -> DataFrame:
    """Build zero-filled features from the available measures, with allocated bandwidth as label."""
    return split_features(
        _read_raw_table(spark, folder), "row_id", exclude=("time_of_day", APPLICATION)
    )


def traffic_cell_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Profile raw columns for values zero-filled by coercion or recoverable by unit conversion."""
    return profile_cell_quality(load(spark, folder, "traffic_text"), "row_id")


def _read_raw_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw table with its source schema, for steps that adapt to the input schema."""
    return read_table(spark, get_table_path(folder, "traffic_text"))
