"""Time-series store for tagged three-phase points, partitioned by UTC day and tag."""

from collections.abc import Collection
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from phaseband.functions.grid import FEATURE_COLUMNS, is_valid_class_tag
from phaseband.functions.literals import text
from phaseband.functions.times import to_utc_date
from phaseband.operators.aggregates import summarize
from phaseband.sources.merges import (
    repartition_by_value,
    repartition_for_write,
    find_affected_partitions,
)
from phaseband.sources.schemas import SCHEMAS, format_schema
from phaseband.sources.snapshots import BatchId, SnapshotTable
from phaseband.sources.tables import read_table

# A point's source ID: from an imported table, the feed, or a write request. Unused IDs are null.
LINEAGE_COLUMNS = ("point_id", "reading_id", "write_id")
KEY_COLUMNS = ("sensor_id", "point_time")
VALUE_COLUMNS = ("fault_type", *FEATURE_COLUMNS)

# ``fault_type`` is the current tag; ``written_tag`` is the original tag, before any backfill.
STORE_SCHEMA = (
    f"{format_schema(LINEAGE_COLUMNS, 'bigint')}, sensor_id bigint, point_time timestamp, fault_type string, "
    f"{format_schema(FEATURE_COLUMNS, 'double')}, written_tag string, point_day date, tag string"
)


class PointStore:
    """Reads and writes the store. Each write is atomic and rewrites only affected day partitions.

    Writes can also go to a staging table, where they are immediately visible to reads, so many
    small batches can be merged in one rewrite. A tombstone table tracks the IDs of overwritten
    points, because several points can merge into one and none of them may be appended again.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._table = SnapshotTable(spark, location, partition_by=("point_day", "tag"))
        self._staged = SnapshotTable(
            spark, f"{location}/_staged", partition_by=("point_day",)
        )
        self._overwritten = SnapshotTable(
            spark, f"{location}/_overwritten", ("point_day",)
        )

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> Self:
        """Open an existing store, raising if it is missing so a wrong path is not read as empty."""
        store = cls(spark, location)
        if not store.exists():
            raise FileNotFoundError(f"There is no store at {location}.")
        return store

    def exists(self) -> bool:
        """Return whether a store exists at the location."""
        return self._table.exists() or self._staged.exists()

    def days(self) -> list[str]:
        """Return the days that have points, as sorted ISO dates."""
        return sorted({*self._table.parts(), *self._staged.parts()})

    def read(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        tag: str | None = None,
    ) -> DataFrame:
        """Read the points in ``[start, end)`` whose tag exactly matches ``tag``.

        Each filter is optional and prunes partitions. Naive datetimes are treated as UTC.
        """
        days, conditions = self.days(), ["true"]
        if start is not None:
            days = [day for day in days if day >= str(_to_utc(start).date())]
            conditions.append(f"point_time >= timestamp'{_to_utc(start)}'")
        if end is not None:
            days = [day for day in days if day <= str(_to_utc(end).date())]
            conditions.append(f"point_time < timestamp'{_to_utc(end)}'")
        if tag is not None:
            conditions.append(
                f"tag = {_tag_partition_expr(text(tag))} AND fault_type = {text(tag)}"
            )
        return self._current(days).filter(" AND ".join(conditions))

    def append(self, points_df: DataFrame, file_per: str | None = None) -> None:
        """Append points that are known to be new, without deduplicating.

        If ``file_per`` is set, each file holds a single value of that bigint expression, as if each
        value had been appended separately.
        """
        new_df = _to_store_schema(points_df)
        repartitioned_df = (
            repartition_by_value(new_df, file_per)
            if file_per
            else repartition_for_write(self._table, new_df)
        )
        self._table.append(repartitioned_df)

    def append_new(
        self, points_df: DataFrame, origin: str, batch: BatchId | None = None
    ) -> None:
        """Append one point for each ID in the ``origin`` column that has never been stored.

        A stream deduplicates its own records, so its batches are only checked against data from
        other writers.
        """
        new_df = _to_store_schema(points_df)
        stream_id = batch.stream if batch else ""
        if self._table.folders_not_from(stream_id):
            new_df = self._unknown(new_df, origin, stream_id)
        elif not batch:
            new_df = new_df.dropDuplicates([origin])
        self._table.append(repartition_for_write(self._table, new_df), batch)

    def upsert(self, writes_df: DataFrame) -> None:
        """Upsert by sensor and time, keeping the existing or new row with the highest ``write_id``.

        An updated point keeps its ``point_id`` or ``reading_id``, distinguishing it from an insert.
        """
        incoming_df = _to_store_schema(writes_df)
        days = (
            find_affected_partitions(self._table, incoming_df)
            if self._table.parts()
            else []
        )
        self._remember_overwritten(incoming_df, days)
        self._replace(
            _upsert_points(self._table.read(days, STORE_SCHEMA), incoming_df), days
        )

    def stage(self, writes_df: DataFrame) -> None:
        """Stage writes with a cheap append. Readers see them as upserted even before ``settle``."""
        self._staged.append(
            repartition_for_write(self._staged, _to_store_schema(writes_df))
        )

    def settle(self) -> None:
        """Merge staged writes into their day partitions. Idempotent, so safe to retry."""
        if days := self._staged.parts():
            self._remember_overwritten(self._staged.read(days, STORE_SCHEMA), days)
            self._replace(self._current(days), days)
            self._staged.replace(self._staged.read(parts=()))

    def retag(self, new_tag: Column, days: Collection[str]) -> None:
        """Replace the tags for the given days, moving points to their new tag partitions."""
        self.settle()
        points_df = self._current(days).withColumn("fault_type", new_tag)
        self._replace(_with_partition_columns(points_df), days)

    def set_aside_unused(self) -> None:
        """Archive replaced directories so that plain Parquet readers do not see duplicates."""
        self._table.set_aside_unused()

    def _unknown(self, points_df: DataFrame, origin: str, stream_id: str) -> DataFrame:
        """Return one point per ID not yet stored, scanning only the input's days and time range."""
        days = find_affected_partitions(self._table, points_df)
        micros_expr = "unix_micros(point_time)"
        bounds_df = points_df.selectExpr(
            f"coalesce(min({micros_expr}), 0)", f"coalesce(max({micros_expr}), 0)"
        )
        min_time, max_time = (
            f"timestamp_micros({micros})" for micros in bounds_df.first()
        )
        id_schema = points_df.select(origin, "point_time").schema
        existing_df = self._table.read_folders(
            self._table.folders_not_from(stream_id, days), id_schema
        )
        seen_df = existing_df.union(self._overwritten.read(days, id_schema))
        seen_ids_df = seen_df.filter(
            f"point_time BETWEEN {min_time} AND {max_time}"
        ).select(origin)
        return (
            points_df.dropDuplicates([origin])
            .join(seen_ids_df, origin, "anti")
            .select(points_df.columns)
        )

    def _remember_overwritten(
        self, writes_df: DataFrame, days: Collection[str]
    ) -> None:
        if not set(days).isdisjoint(self._table.parts()):
            original_df = self._table.read(days, STORE_SCHEMA).filter(
                "write_id IS NULL"
            )
            matched_df = original_df.join(
                writes_df.select(*KEY_COLUMNS).distinct(), list(KEY_COLUMNS), "semi"
            )
            tombstones_df = matched_df.select(
                "point_id", "reading_id", "point_time", "point_day"
            )
            self._overwritten.append(
                repartition_for_write(self._overwritten, tombstones_df)
            )

    def _current(self, days: Collection[str]) -> DataFrame:
        existing_df = self._table.read(days, STORE_SCHEMA)
        if set(days).isdisjoint(self._staged.parts()):
            return existing_df
        return _upsert_points(
            existing_df, self._staged.read(days, STORE_SCHEMA)
        ).select(*existing_df.columns)

    def _replace(self, points_df: DataFrame, days: Collection[str]) -> None:
        self._table.replace(repartition_for_write(self._table, points_df), days)


def read_points(
    spark: SparkSession, location: str, newest_day_suffices: bool = False
) -> DataFrame:
    """Read points from a store or from a plain points table."""
    store = PointStore(spark, location)
    if not store.exists():
        return read_table(spark, location, SCHEMAS["grid_points"])
    if newest_day_suffices and store.days():
        return store.read(start=datetime.fromisoformat(store.days()[-1]))
    return store.read()


def _tag_partition_expr(tag_expr: str) -> str:
    """Map invalid class tags to the ``other`` partition. ``fault_type`` keeps the exact value."""
    return f"if({is_valid_class_tag(tag_expr)}, {tag_expr}, 'other')"


def _to_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _to_store_schema(points_df: DataFrame) -> DataFrame:
    null_lineage_exprs = (
        f"bigint(NULL) AS {name}"
        for name in LINEAGE_COLUMNS
        if name not in points_df.columns
    )
    return _with_partition_columns(
        points_df.selectExpr("*", *null_lineage_exprs, "fault_type AS written_tag")
    )


def _with_partition_columns(points_df: DataFrame) -> DataFrame:
    return points_df.selectExpr(
        *LINEAGE_COLUMNS,
        *KEY_COLUMNS,
        *VALUE_COLUMNS,
        "written_tag",
        f"{to_utc_date('point_time')} AS point_day",
        f"{_tag_partition_expr('fault_type')} AS tag",
    )


def _upsert_points(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Merge incoming writes into the existing points. Unmatched points skip the aggregation."""
    keys_df = incoming_df.select(*KEY_COLUMNS).distinct()
    matched_df = existing_df.join(keys_df, list(KEY_COLUMNS), "left_semi")
    unmatched_df = existing_df.join(keys_df, list(KEY_COLUMNS), "left_anti")
    return _resolve_latest_writes(matched_df, incoming_df).unionByName(unmatched_df)


def _resolve_latest_writes(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the point with the highest ``write_id`` for each key.

    Any write supersedes a point with a null ``write_id``. Ties go to the existing row, so a retried
    write cannot undo a backfill.
    """
    candidates_df = existing_df.selectExpr("*", "true AS is_stored").unionByName(
        incoming_df.selectExpr("*", "false AS is_stored")
    )
    latest_df = summarize(
        candidates_df,
        by=KEY_COLUMNS,
        point_id="max(point_id)",
        reading_id="max(reading_id)",
        last=f"max(struct(write_id, is_stored, written_tag, {', '.join(VALUE_COLUMNS)}))",
    )
    return _with_partition_columns(latest_df.selectExpr("*", "last.*"))
