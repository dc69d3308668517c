"""Read CSV exports as a table of numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phaseband.operators.aggregates import summarize
from phaseband.operators.ordering import with_sorted_index
from phaseband.operators.sizing import lookup_join
from phaseband.sources.schemas import SCHEMAS
from phaseband.sources.tables import publish, read_table
from phaseband.workspace import checkpoint_dataframe, scratch_folder

SOURCE_FORMATS = ("lines", "csv")


def read_lines(
    spark: SparkSession, location: str, source_format: str = "lines"
) -> DataFrame:
    """Read ``file_id``, ``line_no`` and ``line`` from a ``lines`` table or from ``csv`` files."""
    if source_format not in SOURCE_FORMATS:
        raise ValueError(
            f"The source format must be one of {SOURCE_FORMATS}: {source_format!r}"
        )
    if source_format == "lines":
        return read_table(spark, location, SCHEMAS["traffic_lines"])
    return read_csv_lines(spark, location).drop("path")


def read_csv_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read a directory of CSV files, assigning file IDs in path order and 1-based line numbers.

    Spark's CSV reader assumes one header for all files and does not expose line numbers, so the
    files are read as text. Large files are still read in parallel: a line's number is its position
    within its input split plus the line count of the preceding splits.
    """
    raw_df = spark.read.text(location).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place",
        "value AS line",
    )
    # Materialize once, because monotonically_increasing_id() is only stable within a single scan.
    lines_df = publish(raw_df, scratch_folder(spark, "csv-lines"))
    split_stats_df = checkpoint_dataframe(
        summarize(lines_df, ["path", "split_start"], n="count(*)", last="max(place)")
    )
    files_df = with_sorted_index(
        split_stats_df.select("path").distinct(), F.col("path"), "position"
    )
    offsets_df = split_stats_df.join(files_df, "path").selectExpr(
        "path",
        "split_start",
        "position + 1 AS file_id",
        "sum(n) OVER (PARTITION BY path ORDER BY split_start) - last AS shift",
    )
    joined_df = lookup_join(
        lines_df, offsets_df, ["path", "split_start"], spread_by="place"
    )
    return joined_df.selectExpr("file_id", "place + shift AS line_no", "line", "path")
