"""Tests for WARC round trips, gzip compatibility and handling of corrupt records."""

import gzip
import hashlib
import io

import pytest

from phaseband.llm import queries, queries_sql, warc
from phaseband.llm.warc import read_warc, write_warc
from phaseband.llm.warc_records import (
    compress_record,
    compute_labelled_digest,
    read_records,
)
from tests.llm.support import generate_text, make_partitioned_df
from tests.support import make_arrow_table, assert_rows, run_sql

PAGE_SCHEMA = "page_id bigint, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999


def resource(payload: bytes, **fields) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Payload-Digest": compute_labelled_digest(payload),
        **fields,
    }
    return compress_record(headers, payload, level=6)


def corrupt_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member).replace(old, new))


def test_round_trips_edge_case_pages_and_stores_large_duplicates_as_revisits(
    spark, tmp_path
):
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_text = generate_text(0, 900_000)
    pages = [
        *((page_id, f"http://a.example/{page_id}", LARGE) for page_id in (1, 9, 9, 4)),
        *(
            (page_id, "http://b.example/ä b\r\nWARC-Type: revisit", SMALL)
            for page_id in (5, 6)
        ),
        (7, None, None),
        (8, "", ""),
        (None, "http://c.example/", fake_header),
        (10, "http://d.example/", long_text),
    ]
    folder = tmp_path / "with space"
    assert write_warc(
        make_partitioned_df(spark, make_arrow_table(pages, PAGE_SCHEMA)), str(folder)
    ) == len(pages)

    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = page_id in (1, 4)
        record_values = (
            ("revisit", 9, None) if is_revisit else ("response", None, payload)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_values

    records = read_warc(spark, str(folder))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert_rows(
        records.select(*columns), [make_expected_row(n, html) for n, _, html in pages]
    )
    fields = dict(records.select("page_id", "fields").collect())
    assert fields[1]["warc-refers-to"] == fields[9]["warc-record-id"]
    assert fields[7]["warc-target-uri"] == "about:blank"
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in folder.glob("*.warc.gz")
    )
    assert decompressed.count(LARGE.encode()) == 2
    with pytest.raises(FileExistsError):
        write_warc(
            make_partitioned_df(spark, make_arrow_table(pages, PAGE_SCHEMA)),
            str(folder),
        )


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        write_warc(
            make_partitioned_df(spark, make_arrow_table([], PAGE_SCHEMA)),
            f"{tmp_path}/new",
        )
        == 0
    )
    assert read_warc(spark, f"{tmp_path}/new").isEmpty()


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (
            corrupt_gzip_member(resource(b"payload"), b"payload", b"pAyload"),
            "block does not match",
        ),
        (
            corrupt_gzip_member(resource(b"payload"), b"Length: 7", b"Length: 6"),
            "Content-Length",
        ),
        (
            corrupt_gzip_member(resource(b"payload"), b"Length: 7", b"Length: -4"),
            "Content-Length",
        ),
        (
            resource(b"a", **{"WARC-Payload-Digest": compute_labelled_digest(b"b")}),
            "payload does not match",
        ),
        (
            gzip.compress(gzip.decompress(resource(b"two in one member")) * 2),
            "Content-Length",
        ),
        (gzip.compress(b"no record"), "WARC header"),
        (resource(b"payload")[:-6] + bytes(6), "incorrect"),
        (b"\x1f\x8b\x08 noise" * 5_000, "decompressing"),
    ],
    ids=range(8),
)
def test_reports_corrupt_record_once_and_continues_reading(damaged, complaint):
    before = resource(b"before")
    after = resource(b"after")
    first, second, third = read_records(io.BytesIO(before + damaged + after))
    assert (first.payload, third.payload) == (b"before", b"after")
    assert (second.offset, third.offset) == (len(before), len(before + damaged))
    assert complaint in second.error


def test_accepts_hex_encoded_sha256_digests():
    digest = hashlib.sha256(b"text").hexdigest()
    [record] = read_records(
        io.BytesIO(resource(b"text", **{"WARC-Payload-Digest": f"sha256:{digest}"}))
    )
    assert (record.payload_digest, record.error) == (digest, None)


def test_truncated_archive_fails_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        resource(b"whole") + resource(b"cut off")[:-20]
    )
    permissive_df = read_warc(spark, str(tmp_path), strict=False).select(
        "payload", "error"
    )
    assert_rows(
        permissive_df, [(b"whole", None), (None, "the archive ends inside a record")]
    )
    with pytest.raises(Exception, match="ends inside a record"):
        read_warc(spark, str(tmp_path)).count()


def test_falls_back_to_spark_reader_for_non_streamable_schemes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "STREAMED_SCHEMES", ())
    (tmp_path / "two.warc.gz").write_bytes(resource(b"one") + resource(b"two"))
    assert_rows(
        read_warc(spark, str(tmp_path)).select("payload"), [(b"one",), (b"two",)]
    )


def test_query_matches_reference_sql(spark, medium_folder):
    expected = run_sql(medium_folder, queries_sql.WARC_ROUND_TRIP_SQL, ["pages"])
    assert_rows(queries.warc_round_trip(spark, medium_folder), expected)
