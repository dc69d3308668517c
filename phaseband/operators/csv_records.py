"""Parse records from CSV exports whose headers differ from file to file.

The input has ``file_id``, ``line_no`` and ``line`` columns; line 1 of each file is its header.
"""

from pyspark.sql import DataFrame

from phaseband.functions.csv_cells import parse_csv_line, get_cell_by_name
from phaseband.functions.literals import text
from phaseband.functions.numbers import is_integer, parse_bandwidth, parse_number
from phaseband.operators.aggregates import summarize
from phaseband.operators.cleaning import clean_traffic
from phaseband.operators.sizing import lookup_join

# Maps each traffic column to its CSV header name. Only the application type is optional.
HEADER_NAMES = {
    "time_of_day": "Timestamp",
    "application_type": "Application_Type",
    "signal_strength": "Signal_Strength",
    "latency": "Latency",
    "required_bandwidth": "Required_Bandwidth",
    "allocated_bandwidth": "Allocated_Bandwidth",
}
OPTIONAL_COLUMNS = ("application_type",)

# Values treated as null during type inference.
NULL_MARKERS = ("", "NaN", "n/a", "null")

IS_RECORD = "line_no > 1 AND line != ''"


def parse_headers(lines_df: DataFrame) -> DataFrame:
    """Parse each file's ``header`` into an array of names; null if its quoting is malformed."""
    return lines_df.filter("line_no = 1").selectExpr(
        "file_id", f"{parse_csv_line('line')} AS header"
    )


def has_column(column: str) -> str:
    """Return a SQL predicate, never null, for whether ``header`` contains a traffic column."""
    return f"coalesce(array_contains(header, {text(HEADER_NAMES[column])}), false)"


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Return every record with its raw ``line``, a ``status`` and, if ``ok``, its typed values.

    ``bad_header`` marks all records of a file whose header has duplicate names or lacks a required
    column; ``bad_line`` marks malformed quoting or a cell count that differs from the header's.
    """
    required_checks = [
        has_column(column) for column in HEADER_NAMES if column not in OPTIONAL_COLUMNS
    ]
    is_valid_header = " AND ".join(
        [*required_checks, "size(array_distinct(header)) = size(header)"]
    )
    headers_df = parse_headers(lines_df).selectExpr(
        "file_id", f"if({is_valid_header}, header, NULL) AS header"
    )
    cell_exprs = {column: _cell_expr(column) for column in HEADER_NAMES}
    raw_df = _with_cells(lines_df.filter(IS_RECORD), headers_df).selectExpr(
        "file_id",
        "line_no",
        "line",
        "if(header IS NULL, 'bad_header', if(cells IS NULL, 'bad_line', 'ok')) AS status",
        *(
            f"nullif({cell_expr}, '') AS {column}"
            for column, cell_expr in cell_exprs.items()
        ),
    )
    return clean_traffic(raw_df, keep=["file_id", "line_no", "line", "status"])


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer each file's column types from all its data lines, with cell counts by kind."""
    # Include the header line, without counting it, so a file with no data lines keeps its columns.
    parsed_df = _with_cells(
        lines_df.filter(f"line_no = 1 OR ({IS_RECORD})"), parse_headers(lines_df)
    )
    cells_df = parsed_df.selectExpr(
        "file_id", "line_no", "posexplode(cells) AS (column_no, cell)"
    )
    classified_df = cells_df.selectExpr(
        "file_id",
        "column_no",
        "if(line_no = 1, cell, NULL) AS name",
        f"""CASE WHEN line_no = 1 THEN 'name'
                 WHEN cell IN ({", ".join(map(text, NULL_MARKERS))}) THEN 'missing'
                 WHEN {parse_number("cell")} IS NULL THEN 'text'
                 WHEN {is_integer("cell")} THEN 'integer'
                 ELSE 'decimal' END AS kind""",
    )
    counts_df = summarize(
        classified_df,
        by=["file_id", "column_no"],
        column_name="max(name)",
        n_missing="count_if(kind = 'missing')",
        n_integer="count_if(kind = 'integer')",
        n_decimal="count_if(kind = 'decimal')",
        n_text="count_if(kind = 'text')",
    )
    return counts_df.selectExpr(
        "file_id",
        "column_no",
        "column_name",
        """CASE WHEN n_text > 0 THEN 'string'
                WHEN n_integer > 0 AND n_decimal = 0 THEN 'bigint'
                ELSE 'double' END AS inferred_type""",
        "n_missing",
        "n_integer + n_decimal AS n_numbers",
        "n_text",
    )


def with_optional_columns(lines_df: DataFrame) -> DataFrame:
    """Return the data lines with one-hot application ``indicators`` and ``required_mbps``.

    Each is null for files that lack its source column. Application types vary by file, so the
    indicators are sparse: a map from the name of the active indicator to 1.
    """
    parsed_df = _with_cells(lines_df.filter(IS_RECORD), parse_headers(lines_df))
    prefix = text(f"{HEADER_NAMES['application_type']}_")
    extracted_df = parsed_df.filter("cells IS NOT NULL").selectExpr(
        "*",
        f"concat({prefix}, {_cell_expr('application_type')}) AS indicator",
        f"{_cell_expr('required_bandwidth')} AS required",
    )
    return extracted_df.selectExpr(
        "file_id",
        "line_no",
        "cells",
        "if(indicator IS NULL, NULL, map(indicator, 1D)) AS indicators",
        f"{parse_bandwidth('required')} AS required_mbps",
    )


def _cell_expr(column: str) -> str:
    return get_cell_by_name("header", "cells", text(HEADER_NAMES[column]))


def _with_cells(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Add each line's ``header`` and ``cells``; ``cells`` is null unless their lengths match."""
    joined_df = lookup_join(lines_df, headers_df, ["file_id"], spread_by="line_no")
    return joined_df.selectExpr("*", f"{parse_csv_line('line')} AS _cells").selectExpr(
        "* EXCEPT (_cells)",
        "if(array_size(_cells) = array_size(header), _cells, NULL) AS cells",
    )
