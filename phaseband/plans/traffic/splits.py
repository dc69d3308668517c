"""Queries that split the traffic table into training, validation and test sets."""

from pyspark.sql import DataFrame, SparkSession

from phaseband.operators.splits import (
    contiguous_folds,
    shuffle_split,
    stable_split,
    tail_split,
)
from phaseband.sources.tables import load


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle the rows deterministically and hold out exactly 20%, rounded up, for testing."""
    return shuffle_split(_load_row_ids(spark, folder), "row_id")


def stable_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out about 20% of the rows. Adding rows never changes an existing row's split."""
    return stable_split(_load_row_ids(spark, folder), "row_id")


def validation_split(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out the last 20% of the rows for validation, without shuffling."""
    return tail_split(_load_row_ids(spark, folder), "row_id")


def kfold_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the rows to three contiguous cross-validation folds."""
    return contiguous_folds(_load_row_ids(spark, folder), "row_id")


def _load_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "traffic").select("row_id")
