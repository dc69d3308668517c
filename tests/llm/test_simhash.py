"""Tests for SimHash clustering against a brute-force pairwise fingerprint comparison."""

import random
import re
from itertools import combinations
from unittest import mock

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from phaseband.llm import queries, simhash
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    get_component_min_ids,
    read_test_rows,
)
from tests.support import assert_rows, make_df, to_sorted_tuples


def reference_fingerprint(text: str | None, size: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        words[i : i + size] for i in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return list(zip(ids, fingerprints, get_component_min_ids(ids, edges), strict=True))


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@given(st.text("aBÉ \x1c \t\n", max_size=60), st.integers(1, 5), st.integers(1, 12))
def test_chunked_fingerprint_matches_full_text_fingerprint(text, size, chunk_bytes):
    with mock.patch.object(simhash, "BYTES_AT_ONCE", chunk_bytes):
        assert simhash.compute_simhash(text.encode(), size) == to_signed_int64(
            reference_fingerprint(text, size)
        )


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_fingerprints_within_hamming_distance_share_a_signature(spark, distance):
    rng = random.Random(distance)
    pairs = [
        (
            to_signed_int64(bits),
            to_signed_int64(
                bits ^ sum(1 << bit for bit in rng.sample(range(64), distance))
            ),
        )
        for bits in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(500)))
    ]
    nodes_df = make_df(
        spark, [(node,) for pair in pairs for node in pair], "node bigint"
    )
    buckets, ungrouped_buckets = {}, {}
    for node, bucket, group in to_sorted_tuples(
        simhash.generate_signatures(nodes_df, distance)
    ):
        buckets.setdefault(node, set()).add(bucket)
        if group == simhash.NO_GROUP:
            ungrouped_buckets.setdefault(node, set()).add(bucket)
    assert all(
        ungrouped_buckets[a] & buckets[b] or ungrouped_buckets[b] & buckets[a]
        for a, b in pairs
    )


def test_clusters_edge_case_documents_and_keeps_one_row_per_cluster(spark):
    near_duplicates = [
        (200 + n, f"{generate_text(11, 900)} {generate_text(n, 2)}", "a")
        for n in range(40)
    ]
    rows = make_edge_case_documents() + near_duplicates
    corpus = documents(spark, rows)
    expected = reference_groups(rows)
    assert (
        len({bits for _, bits, _ in expected})
        > len({group for *_, group in expected}) + 3
    )
    actual = simhash.cluster_by_simhash(corpus).drop("document_key")
    assert_rows(
        actual,
        [(doc_id, to_signed_int64(bits), group) for doc_id, bits, group in expected],
    )
    retained = {
        row
        for row, (doc_id, _, group) in zip(rows, expected, strict=True)
        if doc_id == group
    }
    assert_rows(simhash.drop_near_duplicates(corpus), documents(spark, retained))


def test_query_matches_brute_force_clusters(spark, medium_folder):
    expected = reference_groups(
        read_test_rows(medium_folder, "documents", "doc_id", "text")
    )
    actual = queries.simhash_near_duplicates(spark, medium_folder)
    assert_rows(
        actual, [(doc_id, f"{bits:016x}", group) for doc_id, bits, group in expected]
    )
