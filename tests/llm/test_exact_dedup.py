"""Test the cuckoo filter index against a reference that groups non-deleted documents by text."""

import hashlib
from collections import defaultdict
from dataclasses import replace

import pytest

from phaseband.llm import frames, queries, queries_sql
from phaseband.llm.cuckoo import CuckooFilter
from phaseband.llm.exact_dedup import DigestIndex, _Bucket, drop_exact_duplicates
from phaseband.operators import sizing
from tests.llm.support import documents, make_edge_case_documents
from tests.support import assert_rows, run_sql


def digest(text) -> bytes:
    return hashlib.sha256(str(text).encode()).digest()


def reference_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_text[text or ""].append(doc_id)
    return [
        (doc_id, keep_id, len(ids), doc_id == keep_id, digest(text))
        for text, ids in ids_by_text.items()
        for keep_id in [max((n for n in ids if n is not None), default=None)]
        for doc_id in ids
    ]


def test_filter_resizes_on_overflow_and_removes_only_deleted_keys():
    bucket = _Bucket(CuckooFilter(), [], set())
    keys = list(map(digest, range(30_000)))
    bucket.insert(keys)
    assert sorted(bucket.keys) == sorted(keys) and len(bytes(bucket.tags)) <= 2.2 * len(
        keys
    )
    bucket.delete(keys[10_000:])
    restored = CuckooFilter(bytes(bucket.tags))
    assert all(key in restored for key in keys[:10_000])
    assert sum(key in restored for key in keys[10_000:]) < 10


def test_false_positive_is_stored_and_survives_deletion_of_colliding_key():
    key = digest("a")
    colliding_key = digest("a")[:8] + digest("b")[8:]
    bucket = _Bucket(CuckooFilter(), [], set())
    bucket.insert([key, colliding_key])
    bucket.delete([key])
    assert bucket.keys == [colliding_key] and colliding_key in bucket.tags


def test_index_applies_inserts_and_deletes_after_reload(spark, tmp_path):
    initial_rows = make_edge_case_documents(long_words=300_000) + [
        (n, f"short {n}", "a") for n in range(100, 900)
    ]
    index = DigestIndex.of(documents(spark, initial_rows), n_buckets=2)
    assert_rows(index.groups().drop("document_key"), reference_groups(initial_rows))

    index.save(str(tmp_path))
    deleted_ids = (42, 47, 100, 101, 12_345)
    new_rows = [
        (1_000, "short 100", "a"),
        (1_001, "short 102", "a"),
        (1_002, None, None),
    ]
    updated_index = (
        DigestIndex.load(spark, str(tmp_path))
        .delete(documents(spark, [(n, None, None) for n in (*deleted_ids, None)]))
        .insert(documents(spark, new_rows))
    )
    active_rows = [row for row in initial_rows if row[0] not in deleted_ids] + new_rows
    assert_rows(
        updated_index.groups().drop("document_key"), reference_groups(active_rows)
    )
    stored_keys_df = updated_index.buckets.selectExpr("explode(keys)")
    assert_rows(stored_keys_df, {(digest(text or ""),) for _, text, _ in active_rows})


def test_deduplicates_skewed_text_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(sizing, "MAX_PROBES_PER_TASK", 20)
    rows = make_edge_case_documents() + [
        (n, "everywhere", "a") for n in range(100, 200)
    ]
    retained_keys = {(keep_id, key) for _, keep_id, _, _, key in reference_groups(rows)}
    expected_rows = {
        row for row in rows if (row[0], digest(row[1] or "")) in retained_keys
    }
    assert_rows(
        drop_exact_duplicates(documents(spark, rows)), documents(spark, expected_rows)
    )


def test_digest_collision_between_different_texts_raises(spark):
    index = DigestIndex.of(documents(spark, [(1, "same", "a"), (2, "same", "a")]))
    colliding_df = index.content.selectExpr(
        "doc_id", "digest", "cast(string(doc_id) AS binary) AS text"
    )
    with pytest.raises(Exception, match="Different texts"):
        replace(index, content=colliding_df).groups().collect()


def test_query_matches_reference_sql(spark, medium_folder):
    expected = run_sql(medium_folder, queries_sql.EXACT_DUPLICATES_SQL, ["documents"])
    assert_rows(queries.exact_duplicates(spark, medium_folder), expected)
