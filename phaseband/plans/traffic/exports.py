"""Ingest and profile CSV exports of network measurements."""

import logging

from pyspark.sql import DataFrame, SparkSession

from phaseband.operators.aggregates import summarize
from phaseband.operators.csv_records import (
    HEADER_NAMES,
    IS_RECORD,
    infer_column_types,
    has_column,
    parse_headers,
    parse_records,
    with_optional_columns,
)
from phaseband.operators.ordering import RowOrder
from phaseband.sources.csv_files import read_lines
from phaseband.sources.tables import load, publish, publish_split_tables, get_table_path
from phaseband.workspace import scratch_folder

log = logging.getLogger(__name__)


def ingest_lines(lines_df: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Publish valid records as ``traffic`` and invalid records as ``quarantine``, and return both.

    Each line is parsed once, and only quarantined records retain their raw text.
    """
    records_df = parse_records(lines_df).selectExpr(
        "* EXCEPT (line)", "if(status = 'ok', NULL, line) AS line"
    )
    table_name_expr = "if(status = 'ok', 'traffic', 'quarantine')"
    valid_df, invalid_df = publish_split_tables(
        records_df, output, ["traffic", "quarantine"], table_name_expr
    )
    return valid_df.drop("line", "status"), invalid_df.select(
        "file_id", "line_no", "status", "line"
    )


def ingest_exports(
    spark: SparkSession, source: str, output: str, source_format: str = "lines"
) -> DataFrame:
    """Load CSV exports into a typed table, converting units and quarantining invalid records.

    ``source`` is a table of ``lines`` or a folder of ``csv`` files. Reruns are idempotent because
    both output tables are overwritten. Returns every record with its status.
    """
    valid_df, invalid_df = ingest_lines(
        read_lines(spark, source, source_format), output
    )
    accepted_df = valid_df.selectExpr(
        "file_id", "line_no", "'ok' AS status", *HEADER_NAMES
    )
    return accepted_df.unionByName(invalid_df.drop("line"), allowMissingColumns=True)


def traffic_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record in ``traffic_lines`` with its status and, if valid, its typed values."""
    return ingest_exports(
        spark, get_table_path(folder, "traffic_lines"), scratch_folder(spark, "ingest")
    )


def prepare_optional_columns(
    spark: SparkSession, source: str, output: str, source_format: str = "lines"
) -> DataFrame:
    """Encode applications and convert required bandwidths in the files that have those columns.

    Publishes the data rows as ``records`` and a per-file report of the applied steps as ``files``.
    """
    lines_df = read_lines(spark, source, source_format)
    records_df = publish(with_optional_columns(lines_df), f"{output}/records")
    totals_df = summarize(
        records_df,
        by=["file_id"],
        n_rows="count(*)",
        n_indicators="count(DISTINCT map_keys(indicators)[0])",
        required_mbps="sum(required_mbps)",
    )
    files_df = (
        lines_df.select("file_id")
        .distinct()
        .join(parse_headers(lines_df), "file_id", "left")
    )
    has_application = has_column("application_type")
    has_bandwidth = has_column("required_bandwidth")
    steps_df = files_df.join(totals_df, "file_id", "left").selectExpr(
        "file_id",
        "coalesce(n_rows, 0) AS n_rows",
        f"{has_application} AS encoded",
        f"if({has_application}, coalesce(n_indicators, 0), NULL) AS n_indicators",
        f"{has_bandwidth} AS converted",
        f"if({has_bandwidth}, coalesce(required_mbps, 0), NULL) AS required_mbps",
    )
    report_df = publish(steps_df, f"{output}/files")
    skip_counts = report_df.selectExpr(
        "count_if(NOT encoded)", "count_if(NOT converted)"
    ).first()
    for step, n_files in zip(("encoding", "unit conversion"), skip_counts, strict=True):
        if n_files:
            log.warning(
                "Skipped the %s in %d files without its column: see %s/files",
                step,
                n_files,
                output,
            )
    return report_df


def csv_optional_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report the optional steps applied to each file in ``traffic_lines``, with their totals."""
    output = scratch_folder(spark, "optional-columns")
    return prepare_optional_columns(
        spark, get_table_path(folder, "traffic_lines"), output
    )


def csv_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each file's schema and count the non-numeric values in each column."""
    return infer_column_types(load(spark, folder, "traffic_lines"))


def csv_sample_index(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a consecutive index to the records of all files, ordered by file and line number."""
    records_df = (
        load(spark, folder, "traffic_lines")
        .filter(IS_RECORD)
        .select("file_id", "line_no")
    )
    return RowOrder.by(records_df, "file_id", "line_no").indexed("sample_index")
