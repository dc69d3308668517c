"""Test secret scanning against reference regexes and hand-computed ownership counts."""

import hashlib
import re

import pyarrow.parquet as pq

from phaseband.llm import queries
from phaseband.llm.secret_scan import scan_secrets
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_test_rows,
)
from tests.support import make_arrow_table, assert_rows, to_sorted_tuples

# All credentials in this file are fake test values.
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_HEX_SECRET = "0123456789abcdef" * 2
FAKE_OPAQUE_TOKEN = "madeUp_9fK2xQ7LzR4vB8nW1sT6yH"

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def reference_summary(doc_id, text):
    spans = sorted(
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, group, min_length)) in enumerate(
            PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    formatted_spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = (sum(span[2] == kind for span in spans) for kind in PATTERNS)
    return (
        doc_id,
        *counts,
        hashlib.sha256(formatted_spans.encode()).hexdigest(),
        formatted_spans,
    )


def test_classifies_secrets_by_distinct_repository_and_owner_counts(spark):
    repo_owners = [(1, "ann"), (2, "ann"), (2, "ann"), (3, "bo"), (4, None)]
    rows = [
        *((doc_id, FAKE_ACCESS_KEY, owner) for doc_id, owner in repo_owners),
        *(
            (doc_id, f"{FAKE_HEX_SECRET} {FAKE_HEX_SECRET}", owner)
            for doc_id, owner in [(5, "ann"), (6, "bo")]
        ),
        *((doc_id, f"key {FAKE_OPAQUE_TOKEN}", "ann") for doc_id in (7, None)),
        *(
            (doc_id, FAKE_OPAQUE_TOKEN[::-1], f"owner {doc_id}")
            for doc_id in (8, 9, 10)
        ),
        (11, "password = xxxxxxxx", "bo"),
    ]
    scanned_df = scan_secrets(
        documents(spark, rows), repository="doc_id", owner="source"
    )
    assert_rows(
        scanned_df.selectExpr("doc_id", "inline(findings)").drop("digest"),
        [
            *((doc_id, "access", 0, 20, 4, 3, "example") for doc_id, _ in repo_owners),
            *(
                (doc_id, "hex", start, start + 32, 2, 2, "shared")
                for doc_id in (5, 6)
                for start in (0, 33)
            ),
            *((doc_id, "opaque", 4, 33, 2, 1, "live") for doc_id in (7, None)),
            (11, "assign", 11, 19, 1, 1, "placeholder"),
        ],
    )


def test_whole_matches_start_at_keyword_and_are_classified_by_value(spark):
    rows = [
        (1, 'é token = "madeUp12"', "ann"),
        (2, "PASSWD:madeUp12 secret = short", "bo"),
    ]
    scanned_df = scan_secrets(
        documents(spark, rows), "doc_id", "source", whole_matches=True
    )
    assert_rows(
        scanned_df.selectExpr("doc_id", "inline(findings)").drop("digest"),
        [(1, "assign", 2, 19, 2, 2, "shared"), (2, "assign", 0, 15, 2, 2, "shared")],
    )


def test_clean_edge_case_rows_and_empty_input_have_no_findings(spark):
    scanned_df = scan_secrets(
        documents(spark, make_edge_case_documents()), "doc_id", "source"
    )
    assert_rows(scanned_df, [(doc_id, []) for doc_id, *_ in make_edge_case_documents()])
    assert scan_secrets(documents(spark, []), "doc_id", "source").isEmpty()


def test_query_matches_reference_patterns(spark, medium_folder, tmp_path):
    edge_case_texts = [
        f'😀é API_KEY\' : "{FAKE_HEX_SECRET}" apikey={FAKE_ACCESS_KEY}',
        "token=secret: abcdefgh, passwd=1234567 and PassWord=12345678",
        f"toKen=abcdefgh ſecret=abcdefgh token\t=abcdefgh {FAKE_HEX_SECRET[:31]} {FAKE_ACCESS_KEY[:15]} x{FAKE_ACCESS_KEY[:16]}x",
        f"{generate_text(0, 300_000)} G{FAKE_HEX_SECRET * 2}G",
        None,
    ]
    rows = (
        read_test_rows(medium_folder, "documents", "doc_id", "text")
        + list(enumerate(edge_case_texts, -9)) * 2
    )
    table = make_arrow_table(
        [*rows, (-1, f"{FAKE_HEX_SECRET} {FAKE_OPAQUE_TOKEN}")],
        "doc_id bigint, text string",
    )
    pq.write_table(
        table.append_column("source", [["a"] * len(table)]),
        tmp_path / "documents.parquet",
    )
    actual = to_sorted_tuples(
        queries.secret_findings(spark, str(tmp_path)).drop("n_live", "n_examples")
    )
    expected_opaque_row = (
        *reference_summary(-1, FAKE_HEX_SECRET)[:-1],
        "hex:0:32,opaque:33:62",
    )
    assert actual == sorted(
        [*(reference_summary(*row) for row in rows), expected_opaque_row]
    )
