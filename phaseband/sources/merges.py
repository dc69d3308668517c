"""Idempotent merges into a partitioned table.

A key must always map to the same partition. A merge then reads and writes only the affected
partitions, regardless of how much history the table holds.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phaseband.functions.arrays import count_below
from phaseband.operators.aggregates import summarize
from phaseband.operators.sizing import collect_bounded, num_cores, is_small
from phaseband.sources.snapshots import SnapshotTable

MAX_AFFECTED_PARTITIONS = 100_000
TARGET_FILE_BYTES = 128 << 20


def find_affected_partitions(table: SnapshotTable, df: DataFrame) -> list[str]:
    """Return the distinct values in ``df`` of the table's first partition column, as strings."""
    partitions_df = df.select(table.partition_by[0]).distinct()
    values_df = partitions_df.selectExpr(f"string({table.partition_by[0]}) AS part")
    return collect_bounded(values_df, MAX_AFFECTED_PARTITIONS, "table partitions")[
        "part"
    ].to_pylist()


def repartition_for_write(table: SnapshotTable, df: DataFrame) -> DataFrame:
    """Repartition so small table partitions get one file and large ones are written in parallel."""
    if is_small(df):
        return df.repartition(
            num_cores(df) if table.partition_by else 1, *table.partition_by
        )
    return df.hint("rebalance", *table.partition_by)


def repartition_by_value(df: DataFrame, value_expr: str) -> DataFrame:
    """Repartition so each value of a bigint expression gets its own write task and output files."""
    distinct_df = df.selectExpr(f"{value_expr} AS value").distinct()
    values = sorted(
        collect_bounded(distinct_df, MAX_AFFECTED_PARTITIONS, "file groups")[
            "value"
        ].to_pylist()
    )
    return df.repartitionById(
        max(len(values), 1), F.expr(count_below(values, "bigint", value_expr))
    )


def append_new(table: SnapshotTable, df: DataFrame, keys: Sequence[str]) -> None:
    """Deduplicate on ``keys`` and append the rows whose keys are not already in the table."""
    new_df = df.dropDuplicates(list(keys))
    if table.exists():
        existing_df = table.read(find_affected_partitions(table, df), df.schema)
        new_df = new_df.join(existing_df.select(*keys), list(keys), "left_anti").select(
            *df.columns
        )
    table.append(repartition_for_write(table, new_df))


def upsert(table: SnapshotTable, df: DataFrame, keys: Sequence[str]) -> None:
    """Insert the rows, replacing existing rows with the same keys."""
    partitions = find_affected_partitions(table, df) if table.exists() else []
    if partitions:
        unmatched_df = table.read(partitions, df.schema).join(
            df.select(*keys), list(keys), "left_anti"
        )
        df = df.unionByName(unmatched_df)
    table.replace(repartition_for_write(table, df), partitions)


def partition_file_stats(table: SnapshotTable) -> DataFrame:
    """Return ``n_files``, ``n_bytes`` and ``folders`` for each combination of partition values."""
    files_df = table.read().selectExpr(
        *table.partition_by, "_metadata.file_path", "_metadata.file_size"
    )
    return summarize(
        files_df.distinct(),
        by=table.partition_by,
        n_files="count(*)",
        n_bytes="sum(file_size)",
        folders="collect_set(url_decode(regexp_extract(file_path, '.*/(write=.*)/', 1)))",
    )


def compact(table: SnapshotTable, file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact the partitions whose average file size is at most half of ``file_bytes``.

    Other partitions are not rewritten. Small files shrink when merged, so their total size can
    overestimate the files needed; compaction repeats until another pass would change nothing.
    """
    partition_cols = list(table.partition_by)
    target_files_expr = f"ceil(n_bytes / {file_bytes})"
    prev_file_count = math.inf
    while 0 < (file_count := len(table.read().inputFiles())) < prev_file_count:
        prev_file_count = file_count
        fragmented_df = partition_file_stats(table).filter(
            f"n_files >= 2 * {target_files_expr}"
        )
        plan = collect_bounded(
            fragmented_df.selectExpr(
                *partition_cols, "folders", f"{target_files_expr} AS _n_files"
            ),
            MAX_AFFECTED_PARTITIONS,
            "fragmented partitions",
        )
        if not len(plan):
            return
        folders = [path for paths in plan["folders"].to_pylist() for path in paths]
        *file_offsets, n_output_files = accumulate(
            plan["_n_files"].to_pylist(), initial=0
        )
        file_ranges = plan.drop_columns("folders").append_column(
            "_first", [file_offsets]
        )
        df = table.read_folders(folders)
        joined_df = df.join(
            F.broadcast(table.spark.createDataFrame(file_ranges)),
            partition_cols or None,
        )
        file_index = F.col("_first") + F.pmod(F.hash(*df.columns), F.col("_n_files"))
        table.rewrite(
            joined_df.repartitionById(n_output_files, file_index.cast("int")).select(
                df.columns
            ),
            folders,
        )
