"""Tests for substring deduplication against a brute-force sliding-window count."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from phaseband.llm import queries, suffix_dedup
from phaseband.llm.prefix_free import PrefixFreeParser
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    read_test_rows,
)
from tests.support import assert_rows


def brute_force_dedup(rows, window):
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for row, text in zip(rows, texts, strict=True):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        retained = bytes(
            b for b, masked in zip(text, duplicate_mask, strict=True) if not masked
        )
        yield row[0], len(text), [
            m.span() for m in re.finditer(b"x+", duplicate_mask)
        ], retained


def assert_matches_brute_force(spark, rows, window):
    deduplicated_df = suffix_dedup.remove_repeats(documents(spark, rows), window)
    actual = deduplicated_df.selectExpr(
        "doc_id", "n_bytes", "transform(spans, s -> array(s.start, s.end))", "kept"
    )
    assert_rows(actual, list(brute_force_dedup(rows, window)))


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=30, max_size=90), min_size=1), st.integers(2, 30)
)
def test_every_window_starts_in_one_phrase_and_contains_its_trigger(texts, window):
    parser = PrefixFreeParser(window)
    lengths = np.array([len(text) for text in texts])
    phrases = parser.phrases("".join(texts).encode(), lengths)
    starts = [p.start + i for p in phrases.itertuples() for i in range(p.n_windows)]
    extents = zip(np.cumsum(lengths) - lengths, lengths, strict=True)
    assert starts == [
        offset + i for offset, length in extents for i in range(length - window + 1)
    ]
    assert phrases.lead.max() + parser.trigger_bytes <= window


def test_removes_exactly_the_duplicate_spans_from_edge_case_documents(spark):
    full_window = generate_text(20, 99).encode("ascii", "ignore").decode()[:200]
    too_short = "q" * 199
    rows = [
        *make_edge_case_documents(long_words=200_000),
        *(
            (60 + n, f"{'<>'[n]}{full_window}{'()'[n]}{too_short}{'[]'[n]}", "a")
            for n in range(2)
        ),
        (62, "z" * 200, "a"),
        (63, "y" * 201, "a"),
        (64, f"{generate_text(21, 30)}{'abc' * 300}{generate_text(22, 30)}", "a"),
        (65, f"{generate_text(23, 60)} between {generate_text(23, 60)}", "a"),
        *(
            (66 + n, text, "a")
            for n, text in enumerate([too_short[:9] + "r" * 150, "r" * 150])
        ),
    ]
    assert_matches_brute_force(spark, rows, 200)


@pytest.mark.parametrize(("window", "hot_contexts"), [(5, 10**6), (24, 10**6), (41, 5)])
def test_mutated_copies_match_brute_force_with_chunking_and_hot_trigger_splitting(
    spark, monkeypatch, window, hot_contexts
):
    monkeypatch.setattr(suffix_dedup, "BYTES_AT_ONCE", 700)
    monkeypatch.setattr(suffix_dedup, "SAMPLE_ONE_IN", 2)
    monkeypatch.setattr(suffix_dedup, "HOT_SAMPLED_CONTEXTS", hot_contexts)
    rng = random.Random(window)
    original = generate_text(30, 200) + "-" * 80

    def make_mutated_copy():
        excerpt = original[rng.randrange(900) :][: rng.randrange(1_200)]
        return "".join(
            chr(rng.randrange(33, 127)) if rng.random() < 0.04 else c for c in excerpt
        )

    assert_matches_brute_force(
        spark, [(n, make_mutated_copy(), "a") for n in range(60)], window
    )


def test_empty_input_returns_no_rows(spark):
    assert suffix_dedup.remove_repeats(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_and_shuffles_texts_once(spark, small_folder):
    rows = brute_force_dedup(
        read_test_rows(small_folder, "documents", "doc_id", "text"), 200
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in rows
    ]
    actual = queries.repeated_passages(spark, small_folder)
    assert_rows(actual, expected)
    final_plan = get_physical_plan(actual).partition("== Initial Plan ==")[0]
    exchange_ids = re.findall(
        r"plan_id=(\d+)\]\n(?:(?!Exchange).*\n){1,4}?.*FileScan", final_plan
    )
    assert len(set(exchange_ids)) == 1
