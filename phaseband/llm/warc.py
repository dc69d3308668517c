"""Write web pages to compressed WARC archives and read archives sequentially.

Spark lists the archives and distributes them across tasks. Tasks stream them through PyArrow's file
systems (local and network mounts, S3, GCS, Azure, HDFS), so memory use depends on record size, not
archive size. On any other file system Spark loads each archive in full, and writing is unsupported.
"""

import io
import uuid
from datetime import UTC, datetime
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from phaseband.llm.batches import Batches, split_batches_by_size, limit_arrow_batch_size
from phaseband.llm.frames import join_lookup
from phaseband.llm.warc_records import (
    compress_record,
    header,
    compute_labelled_digest,
    read_records,
)
from phaseband.operators.aggregates import summarize
from phaseband.sources.files import Location

BYTES_AT_ONCE = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
STREAMED_SCHEMES = ("file:", "s3:", "s3a:", "gs:", "abfs:", "abfss:", "hdfs:")

_HEADER_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": _HEADER_FIELDS_TYPE,
        "http_fields": _HEADER_FIELDS_TYPE,
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def write_warc(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    compression_level: int = 6,
) -> int:
    """Archive (``page_id``, ``url``, ``html``) rows in a new folder and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    stored as a response and the others as revisit records that refer to it. Null html becomes an
    empty payload, a null URL becomes ``about:blank``, and a null id is omitted from its record.
    Duplicate rows each get a record, other columns are ignored, and empty input writes no archive.
    Each task commits one archive under a deterministic name once it is complete, so task retries
    are idempotent.
    """
    target = Location(pages_df.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty.")
    payloads_df = pages_df.selectExpr(
        "page_id", "url", "cast(coalesce(html, '') AS binary) AS payload"
    )
    payloads_df = payloads_df.selectExpr("*", "unhex(sha2(payload, 256)) AS digest")
    digest_counts_df = summarize(
        payloads_df.where(f"length(payload) >= {min_revisit_bytes}"),
        by=["digest"],
        n_pages="count(*)",
        original="max(struct(page_id, url))",
    )
    duplicates_df = digest_counts_df.where("n_pages > 1").drop("n_pages")
    records_df = join_lookup(
        payloads_df, duplicates_df, "digest", spread_by="page_id"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "if(original.page_id <=> page_id, NULL, original) AS original",
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_archive, target.make(), date, compression_level)
    record_counts_df = limit_arrow_batch_size(records_df).mapInArrow(
        write_partition, "n_records bigint"
    )
    return record_counts_df.selectExpr("coalesce(sum(n_records), 0)").first()[0]


def read_warc(spark: SparkSession, location: str, strict: bool = True) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``location`` as one row per record, verifying all digests.

    Besides ``path``, ``offset`` and the maps ``fields`` and ``http_fields``, each row has
    ``record_type``, ``url``, ``payload``, ``payload_bytes`` and a hex ``payload_digest``. A revisit
    record has a null payload but reports the original payload's size and digest. ``page_id`` and
    ``refers_to`` are set in archives from ``write_warc``. A corrupt record fails the job, unless
    ``strict`` is false, in which case it becomes a row with an ``error`` and reading resumes.
    """
    files_df = spark.read.load(
        location, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    is_streamed = all(
        path.startswith(STREAMED_SCHEMES) for path in files_df.inputFiles()[:1]
    )
    content_expr = "binary(NULL) AS content" if is_streamed else "content"
    records_df = files_df.selectExpr("_metadata.file_path", content_expr).mapInArrow(
        partial(_read_archives, strict), from_arrow_schema(_RECORD_SCHEMA)
    )
    content_length_expr = "try_cast(http_fields['content-length'] AS bigint)"
    return records_df.selectExpr(
        "try_cast(fields['x-page-id'] AS bigint) AS page_id",
        "fields['warc-target-uri'] AS url",
        "fields['warc-type'] AS record_type",
        "try_cast(fields['x-refers-to-page-id'] AS bigint) AS refers_to",
        f"coalesce(length(payload), {content_length_expr}) AS payload_bytes",
        "*",
    )


def _write_archive(folder: str, date: str, level: int, batches: Batches) -> Batches:
    members = (
        _build_gzip_member(page, date, level)
        for batch in split_batches_by_size(batches, "payload", BYTES_AT_ONCE)
        for page in batch.to_pylist()
    )
    if (first_member := next(members, None)) is None:
        return
    fs, path = _resolve_file_system(folder)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    n_records = 1
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BYTES_AT_ONCE
    ) as archive:
        archive.write(first_member)
        for member in members:
            archive.write(member)
            n_records += 1
    fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz")
    yield pa.record_batch({"n_records": [n_records]})


def _build_gzip_member(page: dict, date: str, level: int) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = compute_labelled_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
        "X-Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, date, digest),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original),
            "WARC-Refers-To-Date": date,
            "X-Refers-To-Page-ID": original["page_id"],
        }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = header("HTTP/1.1 200 OK", http_fields) + (b"" if original else payload)
    return compress_record(fields, block, level)


def _escape_target_uri(page: dict) -> str:
    """Percent-encode line breaks, spaces and non-ASCII characters in the page's URL."""
    return quote(page["url"] or "about:blank", safe=punctuation)


def _make_record_id(page: dict, date: str, digest: str) -> str:
    name = f"{_escape_target_uri(page)} {date} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _read_archives(strict: bool, batches: Batches) -> Batches:
    rows, n_bytes = [], 0
    for path, content in (
        file for batch in batches for file in zip(*batch.columns, strict=True)
    ):
        uri = path.as_py()
        with io.BufferedReader(_open_archive(uri, content), BYTES_AT_ONCE) as archive:
            for record in read_records(archive):
                if strict and record.error:
                    raise ValueError(f"{uri} at byte {record.offset}: {record.error}")
                rows.append({"path": uri, **record._asdict()})
                # Allow roughly 1 KiB per record for header fields.
                n_bytes += len(record.payload or b"") + 1024
                if n_bytes >= BYTES_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _open_archive(uri: str, content: pa.BinaryScalar) -> pa.NativeFile:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    fs, path = _resolve_file_system(uri)
    return fs.open_input_file(path)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
