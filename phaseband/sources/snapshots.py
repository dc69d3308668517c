"""Parquet tables with atomic appends and merges that tolerate interruptions and reruns.

Spark's overwrite mode deletes the old rows before the new ones exist, so a failure in between loses
them. Here every write goes to its own folder, and a small snapshot manifest, committed last, lists
the folders that make up the table::

    <location>/write=<version>_<id>/<partition folders>/part-*.parquet
    <location>/_snapshots/<version>.json

Readers see the snapshot from either before or after a write. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Collection, Iterator, Sequence
from pathlib import PurePosixPath
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from phaseband.functions.literals import quoted
from phaseband.sources.files import REPLACED, Document, Location

# Names of the folders written by this process, which are the only ones it may delete.
_own_writes: set[str] = set()


class BatchId(NamedTuple):
    """Identifies a micro-batch, so that a replay after a restart is not written twice."""

    stream: str
    number: int


class _Folder(NamedTuple):
    path: str
    part: str
    stream: str | None


class SnapshotTable:
    """A Parquet table with atomic commits.

    ``parts`` are the string values of the first partition column. Each partition can be read and
    overwritten independently. If ``partition_by`` is omitted, the existing partitioning is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._document = Document(spark, f"{self.location}/_snapshots")
        manifest = self._document.load() if self.exists() else {}
        self.partition_by = (
            manifest.get("partition_by", ()) if partition_by is None else partition_by
        )
        self._schema = manifest.get("schema")
        self._folders = [_Folder(*folder) for folder in manifest.get("folders", ())]
        self._batches = manifest.get("batches", {})

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._document.edition > 0

    def parts(self) -> list[str]:
        """Return the sorted values of the non-empty partitions."""
        return sorted({folder.part for folder in self._folders})

    def read(
        self,
        parts: Collection[str] | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read the given partitions (default: all). With a schema, a missing table is empty."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        elif schema is None:
            if not self.exists():
                raise FileNotFoundError(
                    f"No table has been written to {self.location}."
                )
            schema = StructType.fromJson(self._schema)
        return self.read_folders(
            [folder.path for folder in self._folders_of(parts)], schema
        )

    def read_folders(
        self, paths: Collection[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the folders at the given paths, relative to the table root."""
        schema = schema or StructType.fromJson(self._schema)
        reader = self.spark.read.schema(schema)
        if paths:
            reader = reader.option("basePath", self.location)
        df = reader.parquet(*(f"{self.location}/{path}" for path in paths))
        return df.selectExpr(*map(quoted, schema.names))

    def folders_not_from(
        self, stream_id: str, parts: Collection[str] | None = None
    ) -> list[str]:
        """List active folders in the given partitions (default: all) not written by this stream."""
        return [
            folder.path
            for folder in self._folders_of(parts)
            if folder.stream != stream_id
        ]

    def append(self, rows: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append the rows without modifying existing files."""
        self._commit(rows, [], batch_id)

    def replace(
        self,
        rows: DataFrame,
        parts: Collection[str] | None = None,
        batch_id: BatchId | None = None,
    ) -> None:
        """Atomically drop the given partitions (default: all) and add the rows."""
        self._commit(rows, self._folders_of(parts), batch_id)

    def rewrite(self, rows: DataFrame, paths: Collection[str]) -> None:
        """Atomically drop the leaf folders at the given relative paths and add the rows."""
        dropped_paths = set(paths)
        parent_paths = {path.rpartition("/")[0] for path in paths}
        parent_folders = [
            folder for folder in self._folders if folder.path in parent_paths
        ]
        child_folders = [
            folder._replace(path=f"{folder.path}/{name}")
            for folder in parent_folders
            for name in Location(self.spark, f"{self.location}/{folder.path}").names()
        ]
        self._folders = [*set(self._folders).difference(parent_folders), *child_folders]
        self._commit(
            rows,
            [folder for folder in self._folders if folder.path in dropped_paths],
            None,
        )

    def set_aside_unused(self) -> None:
        """Archive replaced and uncommitted writes in ``_replaced``, which Parquet readers ignore.

        A reader that opened the table before the last write may then fail and must retry.
        """
        archive_dir = Location(
            self.spark, f"{self.location}/{REPLACED}/{uuid.uuid4().hex[:12]}"
        )
        for path in self._unused_paths():
            Location(self.spark, self.location).move(path, archive_dir)

    def reclaim(self) -> None:
        """Delete unreferenced folders written by this process and archive the remaining ones."""
        for path in self._unused_paths():
            if path.partition("/")[0] in _own_writes:
                Location(self.spark, self.location).remove(path)
        self.set_aside_unused()

    def _unused_paths(self) -> Iterator[str]:
        active_paths = {folder.path for folder in self._folders}
        ancestors = {
            str(parent)
            for path in active_paths
            for parent in PurePosixPath(path).parents
        }
        names = Location(self.spark, self.location).names()
        paths = [name for name in names if name.startswith("write=")]
        while paths:
            if (path := paths.pop()) in ancestors:
                children = Location(self.spark, f"{self.location}/{path}").names()
                paths += [f"{path}/{name}" for name in children if "=" in name]
            elif path not in active_paths:
                yield path

    def _folders_of(self, parts: Collection[str] | None) -> list[_Folder]:
        selected_partitions = set(self.parts() if parts is None else parts)
        return [
            folder for folder in self._folders if folder.part in selected_partitions
        ]

    def _commit(
        self, rows: DataFrame, dropped: Sequence[_Folder], batch_id: BatchId | None
    ) -> None:
        if batch_id and self._batches.get(batch_id.stream, -1) >= batch_id.number:
            return
        batches = (
            {**self._batches, batch_id.stream: batch_id.number}
            if batch_id
            else self._batches
        )
        new_folders = self._write(rows, batch_id.stream if batch_id else None)
        folders = sorted(set(self._folders).difference(dropped).union(new_folders))
        schema = rows.schema.jsonValue()
        metadata = {"schema": schema, "partition_by": self.partition_by}
        self._document.save({**metadata, "folders": folders, "batches": batches})
        self._schema, self._folders, self._batches = schema, folders, batches

    def _write(self, rows: DataFrame, stream_id: str | None) -> list[_Folder]:
        path = f"write={self._document.edition + 1}_{uuid.uuid4().hex[:12]}"
        _own_writes.add(path)
        rows.write.parquet(
            f"{self.location}/{path}", partitionBy=self.partition_by or None
        )
        if not self.partition_by:
            return [_Folder(path, "", stream_id)]
        prefix = f"{self.partition_by[0]}="
        return [
            _Folder(f"{path}/{name}", unquote(name.removeprefix(prefix)), stream_id)
            for name in Location(self.spark, f"{self.location}/{path}").names()
            if name.startswith(prefix)
        ]
