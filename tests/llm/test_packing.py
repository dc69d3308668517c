"""Test sequence packing against the reference tokenizer, and load balancing of training steps."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from phaseband.llm import queries, tokens
from phaseband.llm.packing import (
    DocumentSegment,
    balance_steps,
    pack_documents,
    pack_tiers,
)
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    read_test_rows,
    with_clashing_columns,
)
from tests.support import to_sorted_tuples


@cache
def tokenizers(name=tokens.DEFAULT_TOKENIZER_FILE):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    return tokens.TokenEncoder.from_file(path), Tokenizer.from_file(path)


def reference_token_ids(text, name=tokens.DEFAULT_TOKENIZER_FILE):
    return tokenizers(name)[1].encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.sampled_from([" ", "  ", "\n", "'ll", "ab", "12", "<|endoftext|>"])
    )
)
def test_chunked_encoding_matches_reference_tokenizer(parts):
    with mock.patch.object(tokens, "CHARACTERS_AT_ONCE", 3):
        assert tokenizers()[0].encode("".join(parts)).tolist() == reference_token_ids(
            "".join(parts)
        )


@pytest.mark.parametrize("name", [tokens.DEFAULT_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_long_words_and_whitespace_runs_match_reference_tokenizer(name):
    text = "Start " + "ab" * 20_000 + " " * 30_000 + "end"
    assert tokenizers(name)[0].encode(text).tolist() == reference_token_ids(text, name)


def test_fills_long_windows_from_shorter_tiers_before_splitting_documents():
    assert list(pack_tiers([26, 4, 2, 7, 3], [4, 8, 16])) == [
        (16, [DocumentSegment(0, 0, 16)]),
        (
            16,
            [
                DocumentSegment(0, 16, 10),
                DocumentSegment(1, 0, 4),
                DocumentSegment(2, 0, 2),
            ],
        ),
        (8, [DocumentSegment(3, 0, 7), DocumentSegment(4, 0, 1)]),
        (4, [DocumentSegment(4, 1, 2)]),
    ]


@given(st.lists(st.integers(1, 80), max_size=40))
def test_packs_each_token_once_and_fills_all_but_last_window(lengths):
    windows = list(pack_tiers(lengths, [4, 16, 32]))
    packed = [
        (s.document, s.start + n)
        for _, segments in windows
        for s in segments
        for n in range(s.length)
    ]
    assert sorted(packed) == [
        (i, n) for i, length in enumerate(lengths) for n in range(length)
    ]
    assert all(
        sum(segment.length for segment in segments) == tier
        for tier, segments in windows[:-1]
    )


def test_edge_case_documents_round_trip_regardless_of_partitioning(spark):
    rows = (
        make_edge_case_documents(long_words=30_000) + [(99, "the same row", "a")] * 300
    )
    packed, repacked = (
        pack_documents(corpus_df, tokens.TokenEncoder.from_file(), 1, pool_bytes=20_000)
        .toArrow()
        .sort_by("sequence_id")
        for corpus_df in (documents(spark, rows), documents(spark, rows[::-1], 5))
    )
    assert packed.equals(repacked) and len(packed["sequence_id"].unique()) == len(
        packed
    )
    actual = Counter(
        (segment["doc_id"], segment["doc_tokens"], segment["start"] + i, int(token))
        for row in packed.to_pylist()
        for segment in row["pieces"]
        for i, token in enumerate(
            np.frombuffer(row["ids"], "<u4", segment["length"], 4 * segment["offset"])
        )
    )
    tokenised = [(doc_id, [*reference_token_ids(text), 1]) for doc_id, text, _ in rows]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenised
        for token in enumerate(ids)
    )


def test_balances_sequence_count_and_cost_across_ranks(spark):
    sequences_df = spark.range(1_000).selectExpr(
        "id AS sequence_id",
        "if(id % 2 = 0, 1024, 2048) AS tier",
        "array(named_struct('length', bigint(pmod(hash(id), 1000)))) AS pieces",
    )
    assignments = balance_steps(
        with_clashing_columns(sequences_df), n_ranks=4
    ).toPandas()
    assignments["cost"] = [
        segments[0]["length"] ** 2 for segments in assignments.pieces
    ]
    full_steps = assignments[
        assignments.step < assignments.groupby("tier").step.transform("max")
    ]
    assert len(assignments) == 1_000 and len(full_steps) == 3 * 128 + 7 * 64
    for (tier, _), step in full_steps.groupby(["tier", "step"]):
        rank_costs = step.groupby("rank").cost
        assert rank_costs.size().tolist() == [32_768 // tier] * 4
        assert rank_costs.sum().max() < 1.05 * rank_costs.sum().mean()


def test_empty_input_returns_no_segments(spark):
    assert queries.build_packed_segments(documents(spark, [])).isEmpty()


def test_query_covers_every_document_with_minimal_padding(spark, medium_folder):
    rows = read_test_rows(medium_folder, "documents", "doc_id", "text")
    ids_by_doc = {
        doc_id: np.array([*reference_token_ids(text), 1], "<u4")
        for doc_id, text in rows
    }
    segments = to_sorted_tuples(
        queries.packed_sequences(spark, medium_folder).drop("tier", "step", "rank")
    )
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in segments:
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        doc_offsets[doc_id] += length
    for _, _, length, *_, sequence_id, offset in sorted(
        segments, key=lambda segment: segment[-2:]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    length_counts = Counter(sequence_lengths.values())
    full_sequence_counts = [
        length_counts.pop(tier, 0) for tier in (256, 512, 1024, 2048)
    ]
    assert np.count_nonzero(full_sequence_counts) >= 3 and length_counts.total() <= 1
