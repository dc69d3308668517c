"""Exact deduplication using a cuckoo-filter index of the active documents' SHA-256 digests.

Digests are hash-partitioned into buckets, each with a filter and its stored keys. A filter miss
guarantees that a digest is new. Only hits are verified, against the texts with that digest, so a
unique text is never compared with another. Deleting a digest's last document removes it from the
filter, and a filter that overflows is rebuilt at twice the size from its stored keys.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from phaseband.llm.batches import Batches
from phaseband.llm.cuckoo import CuckooFilter
from phaseband.llm.frames import DOCUMENT_KEY, TEXT_BYTES, join_lookup, filter_documents
from phaseband.operators.aggregates import summarize, create_summary_df
from phaseband.operators.sizing import num_shuffle_partitions
from phaseband.sources.files import Document
from phaseband.workspace import checkpoint_dataframe

KEYS_PER_BUCKET = 100_000

_DIGEST_EXPR = f"unhex(sha2({TEXT_BYTES}, 256)) AS digest"
_DIGEST_LIST_TYPE = pa.list_(pa.binary())
_BUCKET_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "tags": pa.binary(),
        "keys": _DIGEST_LIST_TYPE,
        "hits": _DIGEST_LIST_TYPE,
    }
)
_TABLE_SCHEMAS = {
    "buckets": "bucket int, tags binary, keys array<binary>, hits array<binary>",
    "members": "document_key struct<id: bigint, text_hash: bigint>, digest binary",
    "content": "doc_id bigint, digest binary, text binary",
}


@dataclass(frozen=True)
class DigestIndex:
    """Immutable index of a corpus's active documents. Updates return a new index.

    ``buckets`` holds each filter's tags, its stored keys and the keys that have hit it. ``members``
    holds each document's digest, and ``content`` its text. Texts of any length are compared byte
    for byte; null is treated as an empty string.
    """

    n_buckets: int
    buckets: DataFrame
    members: DataFrame
    content: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, n_buckets: int | None = None) -> Self:
        """Build an index. If it will grow, allow one bucket per ``KEYS_PER_BUCKET`` documents."""
        if n_buckets is None:
            min_buckets = math.ceil(documents.count() / KEYS_PER_BUCKET)
            n_buckets = max(min_buckets, 4 * num_shuffle_partitions(documents))
        empty_tables = (
            create_summary_df(documents.sparkSession, [], schema)
            for schema in _TABLE_SCHEMAS.values()
        )
        return cls(n_buckets, *empty_tables).insert(documents)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load an index written by a completed ``save``."""
        n_buckets = Document(spark, f"{folder}/settings").load()["n_buckets"]
        tables = (
            spark.read.schema(_TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}")
            for name in _TABLE_SCHEMAS
        )
        return cls(n_buckets, *tables)

    def save(self, folder: str) -> None:
        """Write the index to a new folder, with the content partitioned and sorted by digest."""
        content = self.content.repartition("digest").sortWithinPartitions("digest")
        for name, table in zip(
            _TABLE_SCHEMAS, (self.buckets, self.members, content), strict=True
        ):
            table.write.parquet(f"{folder}/{name}")
        Document(content.sparkSession, f"{folder}/settings").save(
            {"n_buckets": self.n_buckets}
        )

    def insert(self, documents: DataFrame) -> Self:
        """Insert all rows, including duplicates and rows with null ids."""
        new_members = checkpoint_dataframe(
            documents.selectExpr(f"{DOCUMENT_KEY} AS document_key", _DIGEST_EXPR)
        )
        new_digests = new_members.select("digest").mapInArrow(
            _cap_duplicate_digests, "digest binary"
        )
        new_content = documents.selectExpr(
            "doc_id", _DIGEST_EXPR, f"{TEXT_BYTES} AS text"
        )
        return replace(
            self,
            buckets=self._buckets_after(_Bucket.insert, new_digests),
            members=self.members.unionByName(new_members),
            content=self.content.unionByName(new_content),
        )

    def delete(self, doc_ids: DataFrame) -> Self:
        """Delete documents by ``doc_id``, ignoring unknown and null ids."""
        deleted_ids = doc_ids.selectExpr("doc_id AS gone_id").distinct()
        is_deleted = self.members["document_key.id"] == deleted_ids["gone_id"]
        members = checkpoint_dataframe(
            self.members.join(deleted_ids, is_deleted, "anti")
        )
        affected_digests = (
            self.members.join(deleted_ids, is_deleted, "semi")
            .select("digest")
            .distinct()
        )
        orphaned_digests = affected_digests.join(
            members.select("digest").distinct(), "digest", "anti"
        )
        return replace(
            self,
            buckets=self._buckets_after(_Bucket.delete, orphaned_digests),
            members=members,
            content=self.content.join(deleted_ids.toDF("doc_id"), "doc_id", "anti"),
        )

    def groups(self) -> DataFrame:
        """Return the duplicate group of each indexed row.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and
        ``document_key``. Among identical texts, the largest id is kept. Duplicate rows all count
        towards the group size and share the same ``kept`` value. A null id is kept only if its
        group has no other id.
        """
        hits = self.buckets.selectExpr("explode(hits) AS digest", "true AS is_hit")
        candidates = join_lookup(
            self.content, hits, "digest", spread_by="doc_id", is_stored=True
        )
        verified = summarize(
            candidates.filter("is_hit"),
            by=["digest"],
            keep_id="max(doc_id)",
            group_size="""if(min(text) = max(text), count(*),
                             raise_error('Different texts have the same SHA-256 digest.'))""",
        )
        duplicate_groups = verified.filter("group_size > 1")
        return join_lookup(
            self.members, duplicate_groups, "digest", spread_by="document_key"
        ).selectExpr(
            "document_key.id AS doc_id",
            "coalesce(keep_id, document_key.id) AS keep_id",
            "coalesce(group_size, 1) AS group_size",
            "keep_id IS NULL OR keep_id <=> document_key.id AS kept",
            "digest",
            "document_key",
        )

    def _buckets_after(self, update_fn: Callable, digests: DataFrame) -> DataFrame:
        def update_bucket(
            key: tuple, existing: pa.Table, incoming: pa.Table
        ) -> pa.Table:
            bucket = _Bucket.from_table(existing)
            update_fn(bucket, sorted(incoming["digest"].to_pylist()))
            return bucket.to_table(key[0].as_py())

        def group_by_bucket(df: DataFrame):
            return df.repartition(num_shuffle_partitions(df), "bucket").groupBy(
                "bucket"
            )

        bucketed_digests = digests.selectExpr(
            f"pmod(hash(digest), {self.n_buckets}) AS bucket", "digest"
        )
        cogrouped = group_by_bucket(self.buckets).cogroup(
            group_by_bucket(bucketed_digests)
        )
        return checkpoint_dataframe(
            cogrouped.applyInArrow(update_bucket, _TABLE_SCHEMAS["buckets"])
        )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the full row with the largest id. Null text counts as empty."""
    return filter_documents(documents, DigestIndex.of(documents).groups())


@dataclass
class _Bucket:
    """Mutable, task-local representation of one row of ``DigestIndex.buckets``."""

    tags: CuckooFilter
    keys: list[bytes]
    hits: set[bytes]

    @classmethod
    def from_table(cls, table: pa.Table) -> Self:
        for row in table.to_pylist():
            return cls(CuckooFilter(row["tags"]), row["keys"], set(row["hits"]))
        return cls(CuckooFilter(), [], set())

    def to_table(self, bucket_id: int) -> pa.Table:
        return pa.table(
            [[bucket_id], [bytes(self.tags)], [self.keys], [sorted(self.hits)]],
            _BUCKET_SCHEMA,
        )

    def insert(self, digests: list[bytes]) -> None:
        for digest in digests:
            if digest in self.tags:
                self.hits.add(digest)
            else:
                self._store(digest)
        # A false positive needs its own tag, or deleting the colliding key would remove it too.
        for digest in sorted(self.hits.difference(self.keys)):
            self._store(digest)

    def delete(self, digests: list[bytes]) -> None:
        deleted = set(digests)
        for digest in digests:
            self.tags.delete(digest)
        self.keys = [key for key in self.keys if key not in deleted]
        self.hits -= deleted

    def _store(self, digest: bytes) -> None:
        self.keys.append(digest)
        if not self.tags.insert(digest):
            self.tags = self.tags.resized(self.keys)


def _cap_duplicate_digests(batches: Batches) -> Batches:
    """Emit each digest at most twice per batch, since two are enough to register a filter hit."""
    for batch in batches:
        value_counts = batch["digest"].value_counts()
        digests = value_counts.field("values")
        counts = value_counts.field("counts").to_numpy()
        yield pa.record_batch(
            {"digest": pa.concat_arrays([digests, digests.filter(counts > 1)])}
        )
