"""Maintenance for tables that jobs append to, including the time-series store."""

from pyspark.sql import DataFrame, SparkSession

from phaseband.sources.merges import TARGET_FILE_BYTES, compact, partition_file_stats
from phaseband.sources.snapshots import SnapshotTable
from phaseband.sources.tables import read_table
from phaseband.workspace import checkpoint_dataframe


def show_table(spark: SparkSession, table: str) -> DataFrame:
    """Return the current rows of a table."""
    return read_table(spark, table)


def compact_table(
    spark: SparkSession, table: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the small files left by repeated appends. Requires exclusive access to the table.

    Rows are unchanged, and an interrupted run loses no data. Replaced files are deleted if this
    process wrote them, and otherwise left in ``_replaced`` for the table's owner to remove. Returns
    ``files_before`` and ``files_after`` for each partition.
    """
    target = SnapshotTable(spark, table)
    partition_cols = list(target.partition_by)
    before_df = checkpoint_dataframe(
        partition_file_stats(target).selectExpr(
            *partition_cols, "n_files AS files_before"
        )
    )
    compact(target, file_bytes)
    target.reclaim()
    after_df = partition_file_stats(target).selectExpr(
        *partition_cols, "n_files AS files_after"
    )
    return checkpoint_dataframe(before_df.join(after_df, partition_cols or None))
