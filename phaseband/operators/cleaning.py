"""Parse raw string columns into typed values. No operator in this module drops rows."""

import logging
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from phaseband.functions.arrays import array_of
from phaseband.functions.literals import quoted, text
from phaseband.functions.numbers import (
    finite_or_null,
    parse_bandwidth,
    parse_number,
    parse_rate,
)
from phaseband.functions.times import parse_time_of_day
from phaseband.operators.aggregates import summarize
from phaseband.sources.schemas import APPLICATION, BANDWIDTHS, LABEL, MEASURES

log = logging.getLogger(__name__)


def convert_bandwidth(
    rows: DataFrame, key: str, column: str, strict: bool = False
) -> DataFrame:
    """Return ``mbps`` and a ``status`` per row. Strings need a unit; numeric columns pass through.

    In strict mode an invalid value fails the job and is included in the error message.
    """
    quoted_col = quoted(column)
    if _is_numeric(rows, column):
        mbps_df = rows.selectExpr(
            key, f"{finite_or_null(f'double({quoted_col})')} AS mbps"
        )
        return mbps_df.selectExpr("*", "if(mbps IS NULL, 'missing', 'ok') AS status")
    return _parse_with_status(rows, key, column, parse_rate, "mbps", strict)


def format_times(
    rows: DataFrame, key: str, column: str, strict: bool = False
) -> DataFrame:
    """Format ``column`` as ``HH:MM:SS`` and return it with a ``status`` per row.

    In strict mode an invalid time fails the job and is included in the error message.
    """
    return _parse_with_status(
        rows, key, column, parse_time_of_day, quoted(column), strict
    )


def cast_to_double(
    rows: DataFrame, key_cols: Sequence[str], bandwidth_cols: Collection[str] = ()
) -> DataFrame:
    """Cast every column except ``key_cols`` to double; unparseable values become null.

    Values in ``bandwidth_cols`` may include a unit.
    """

    def to_double_expr(column: str) -> str:
        if _is_numeric(rows, column):
            return finite_or_null(f"double({quoted(column)})")
        parser = parse_bandwidth if column in bandwidth_cols else parse_number
        return parser(f"string({quoted(column)})")

    return rows.selectExpr(
        *(
            (
                quoted(column)
                if column in key_cols
                else f"{to_double_expr(column)} AS {quoted(column)}"
            )
            for column in rows.columns
        )
    )


def split_features(
    rows: DataFrame, key: str, label_col: str = LABEL, exclude: Collection[str] = ()
) -> DataFrame:
    """Split each row into a ``label`` and a ``features`` array of the remaining columns.

    Features follow schema order. Missing or unparseable values are filled with 0 and counted in
    ``n_filled``.
    """
    feature_cols = [
        name for name in rows.columns if name not in (key, label_col, *exclude)
    ]
    log.info("Feature order: %s", ", ".join(feature_cols))
    quoted_cols = [quoted(name) for name in (*feature_cols, label_col)]
    filled_exprs = [f"coalesce({column}, 0D)" for column in quoted_cols]
    return cast_to_double(
        rows.selectExpr(key, *quoted_cols), [key], BANDWIDTHS
    ).selectExpr(
        key,
        f"cast({array_of(filled_exprs[:-1])} AS array<double>) AS features",
        f"{filled_exprs[-1]} AS label",
        f"{' + '.join(f'int({column} IS NULL)' for column in quoted_cols)} AS n_filled",
    )


def clean_traffic(raw_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns followed by parsed measurements. Invalid values become null."""
    passthrough_cols = [*keep, "time_of_day", APPLICATION]
    traffic_df = raw_df.selectExpr(
        *keep,
        f"{parse_time_of_day('time_of_day')} AS time_of_day",
        APPLICATION,
        *MEASURES,
        LABEL,
    )
    return cast_to_double(traffic_df, passthrough_cols, BANDWIDTHS)


def profile_cell_quality(raw_df: DataFrame, key: str) -> DataFrame:
    """Count the blanks, numbers, rates with a unit and other values in each string column."""
    quoted_cols = {name: quoted(name) for name in raw_df.columns if name != key}
    classified_df = raw_df.selectExpr(
        *(f"{_cell_kind_expr(column)} AS {column}" for column in quoted_cols.values())
    )
    counts_expr = array_of(
        f"""struct({text(name)} AS column_name,
                   count_if({column} = 'blank') AS n_blank,
                   count_if({column} = 'number') AS n_numbers,
                   count_if({column} = 'rate') AS n_rates,
                   count_if({column} = 'other') AS n_other,
                   try_divide(count_if({column} != 'number'), count(*)) AS zero_filled_share)"""
        for name, column in quoted_cols.items()
    )
    return summarize(classified_df, counts=counts_expr).selectExpr("inline(counts)")


def _cell_kind_expr(column: str) -> str:
    return f"""CASE WHEN coalesce(trim({column}), '') = '' THEN 'blank'
                    WHEN {parse_number(column)} IS NOT NULL THEN 'number'
                    WHEN {parse_rate(column)} IS NOT NULL THEN 'rate'
                    ELSE 'other' END"""


def _is_numeric(rows: DataFrame, column: str) -> bool:
    return isinstance(rows.schema[column].dataType, NumericType)


def _parse_with_status(
    rows: DataFrame,
    key: str,
    column: str,
    parser: Callable[[str], str],
    output_col: str,
    strict: bool,
) -> DataFrame:
    parsed_df = rows.selectExpr(
        key, f"{quoted(column)} AS _cell", f"{parser(quoted(column))} AS _value"
    )
    error_expr = f"raise_error(concat({text(f'Invalid value in {column}: ')}, '\"', _cell, '\"'))"

    def build_result_expr(if_ok: str, if_missing: str, if_invalid: str) -> str:
        otherwise = error_expr if strict else if_invalid
        return f"if(_value IS NOT NULL, {if_ok}, if(_cell IS NULL, {if_missing}, {otherwise}))"

    return parsed_df.selectExpr(
        key,
        f"{build_result_expr('_value', 'NULL', 'NULL')} AS {output_col}",
        f"{build_result_expr(text('ok'), text('missing'), text('invalid'))} AS status",
    )
