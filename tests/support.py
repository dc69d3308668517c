"""Helpers for building small test tables and comparing results with expected rows."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from phaseband.sources.schemas import SCHEMAS

MIDNIGHT = datetime(2025, 3, 2, tzinfo=UTC)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples. ``schema`` is an input table name or a DDL string."""
    fields = [column.split() for column in SCHEMAS.get(schema, schema).split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.table(
        {
            name: pa.array(values, _ARROW_TYPES[data_type])
            for (name, data_type), values in zip(fields, columns, strict=True)
        }
    )


def make_df(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def append_parquet_file(folder: Path, rows, schema: str) -> str:
    """Write the rows to a new Parquet part file in ``folder`` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(rows, schema)
    pq.write_table(table, folder / f"part-{len(list(folder.iterdir())):03d}.parquet")
    return str(folder)


@contextmanager
def stop_at_call(owner: type, method: str, number: int) -> Iterator[None]:
    """Inject a failure from a method's ``number``-th call onward and assert the block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def call_or_fail(*args):
        if next(call_counter) >= number:
            raise RuntimeError("staged stop")
        return original(*args)

    with mock.patch.object(owner, method, call_or_fail), pytest.raises(
        Exception, match="staged stop"
    ):
        yield


def read_finite(folder: str, table_name: str) -> pd.DataFrame:
    """Read an input table into pandas, replacing infinite values with NaN."""
    return pd.read_parquet(f"{folder}/{table_name}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )


def run_sql(
    folder: str, statement: str, tables: Iterable[str] = tuple(SCHEMAS)
) -> pa.Table:
    with duckdb.connect() as connection:
        for name in tables:
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        return connection.sql(statement).to_arrow_table()


def to_sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with all timestamps converted to UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = zip(
        *(map(_to_utc, column.to_pylist()) for column in table.columns), strict=True
    )
    return sorted(rows, key=_sort_key)


def assert_rows(found: DataFrame | pa.Table, expected) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    if isinstance(expected, DataFrame | pa.Table):
        assert found.schema.names == expected.schema.names
        expected = to_sorted_tuples(expected)
    found, expected = to_sorted_tuples(found), sorted(expected, key=_sort_key)
    assert len(found) == len(expected)
    diffs = [
        pair for pair in zip(found, expected, strict=True) if not _values_match(*pair)
    ]
    assert not diffs, f"{len(diffs)} rows differ, first (found, expected): {diffs[0]}"


def assert_quantiles(values, estimates: dict[float, float]) -> None:
    """Assert that each estimate occurs in ``values`` and has a rank error of at most 0.5%."""
    for quantile, estimate in estimates.items():
        min_rank = np.mean(values < estimate - 1e-9)
        max_rank = np.mean(values <= estimate + 1e-9)
        assert (
            min_rank < max_rank
            and min_rank <= quantile + 0.005
            and max_rank >= quantile - 0.005
        )


def _to_utc(value):
    if not isinstance(value, datetime):
        return value
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def _sort_key(row: tuple) -> tuple:
    exact_values = (value for value in row if not isinstance(value, float | list))
    return tuple((value is None, type(value).__name__, value) for value in exact_values)


def _values_match(found, expected) -> bool:
    if isinstance(found, list | tuple) and isinstance(expected, list | tuple):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    if isinstance(found, float) and expected is not None:
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
