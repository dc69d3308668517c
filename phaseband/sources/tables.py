"""Read input tables and publish results."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from phaseband.functions.literals import quoted
from phaseband.session import run_concurrently
from phaseband.sources.files import REPLACED, Location
from phaseband.sources.schemas import SCHEMAS
from phaseband.sources.snapshots import SnapshotTable

_SUCCESS = "_SUCCESS"


def get_table_path(folder: str, table_name: str) -> str:
    """Return the path of a table in a data folder, either a Parquet file or a directory."""
    return f"{folder.rstrip('/')}/{table_name}.parquet"


def read_table(
    spark: SparkSession, location: str, schema: str | None = None
) -> DataFrame:
    """Read a plain Parquet table or the current snapshot of a ``SnapshotTable``."""
    snapshot_table = SnapshotTable(spark, location)
    folder = Location(spark, location)
    if snapshot_table.exists():
        return snapshot_table.read(schema=schema)
    if folder.has(REPLACED) and not folder.has(_SUCCESS):
        raise FileNotFoundError(
            f"A job stopped while replacing {location}. Run it again."
        )
    return (spark.read.schema(schema) if schema else spark.read).parquet(location)


def load(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table from a data folder using its declared schema."""
    return read_table(spark, get_table_path(folder, table_name), SCHEMAS[table_name])


def publish(
    rows: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the plain Parquet table at ``location`` with the rows and read it back.

    The previous run's files stay readable until the new ones are complete, and are then archived in
    ``_replaced``, which readers of the table ignore.
    """
    with _stage_write(rows, location, partition_by) as staging_path:
        return _commit_staged_write(staging_path, location, rows)


def publish_split_tables(
    rows: DataFrame, output_dir: str, table_names: Sequence[str], table_name_expr: str
) -> list[DataFrame]:
    """Publish each row to the table under ``output_dir`` selected by ``table_name_expr``.

    The rows are computed and written once, so all tables have the same schema.
    """
    with _stage_write(
        rows.selectExpr("*", f"{table_name_expr} AS table_name"),
        output_dir,
        ["table_name"],
    ) as staging_path:
        return [
            _commit_staged_write(
                f"{staging_path}/table_name={name}", f"{output_dir}/{name}", rows
            )
            for name in table_names
        ]


def publish_tables(
    spark: SparkSession, output_dir: str, **tables: DataFrame
) -> list[DataFrame]:
    """Publish several tables concurrently, each under its name in ``output_dir``."""
    write_tasks = (
        partial(publish, df, f"{output_dir}/{name}") for name, df in tables.items()
    )
    return run_concurrently(spark, *write_tasks)


@contextmanager
def _stage_write(
    rows: DataFrame, folder: str, partition_by: Sequence[str]
) -> Iterator[str]:
    """Write the rows to a hidden staging folder, yield its path, and remove it on success."""
    staging_name = f"_draft-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{folder}/{staging_name}", partitionBy=list(partition_by))
    yield f"{folder}/{staging_name}"
    Location(rows.sparkSession, folder).remove(staging_name)


def _commit_staged_write(
    staging_path: str, location: str, rows: DataFrame
) -> DataFrame:
    """Replace a table's files with the staged files. ``_SUCCESS`` is absent during the swap."""
    spark = rows.sparkSession
    if SnapshotTable(spark, location).exists():
        raise FileExistsError(f"{location} holds a table that jobs merge into.")
    staging_dir = Location(spark, staging_path)
    table_dir = Location(spark, location)
    if not _list_data_entries(staging_dir):
        rows.limit(0).write.mode("append").parquet(staging_path)
    archive_dir = Location(spark, f"{location}/{REPLACED}/{uuid.uuid4().hex[:12]}")
    for entry in [*filter(table_dir.has, [_SUCCESS]), *_list_data_entries(table_dir)]:
        table_dir.move(entry, archive_dir)
    for entry in _list_data_entries(staging_dir):
        staging_dir.move(entry, table_dir)
    table_dir.create(_SUCCESS, b"")
    return (
        spark.read.schema(rows.schema)
        .parquet(location)
        .selectExpr(*map(quoted, rows.columns))
    )


def _list_data_entries(folder: Location) -> list[str]:
    """List Spark data files and partition folders, skipping hidden entries."""
    visible = (name for name in folder.names() if not name.startswith((".", "_")))
    return [name for name in visible if name.startswith("part-") or "=" in name]
