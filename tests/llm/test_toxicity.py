"""Tests for the positive-unlabelled (PU) toxicity classifier, evaluated on held-out documents."""

import zlib
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from phaseband.llm import queries, toxicity
from phaseband.llm.terms import compute_document_frequencies
from phaseband.llm.toxicity import (
    TermSetSample,
    ToxicityModel,
    fit_toxicity,
    minimise_risk,
)
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_test_rows,
)
from tests.support import assert_rows, to_sorted_tuples

# Insults made up for the tests.
INSULTS = ("zonkhead", "Zonkface", "wumbo")


def generate_toxic_text(seed: int) -> str:
    return (
        f"{generate_text(seed, 40)} {INSULTS[seed % 3]}! {generate_text(-seed - 1, 20)}"
    )


def generate_numeric_words(count: int) -> str:
    """Return ``count`` distinct five-digit hexadecimal words, separated by spaces."""
    return " ".join(f"{n:05x}" for n in range(count))


def fit_model(spark, toxic: list[str], clean: list[str]) -> ToxicityModel:
    """Fit a model on a corpus in which every second toxic text is labelled positive."""
    rows = [(n, text, None) for n, text in enumerate(toxic + clean)]
    positive_df = documents(spark, rows[: len(toxic) : 2])
    return fit_toxicity(positive_df, documents(spark, rows), len(toxic) / len(rows))


def get_retained_texts(spark, model: ToxicityModel, texts: list[str]) -> set[str]:
    retained_df = model.clean_documents(
        documents(spark, [(0, text, None) for text in texts])
    )
    return {text for (text,) in to_sorted_tuples(retained_df.select("text"))}


def test_terms_are_lowercased_words_and_prefixes_without_punctuation():
    frequencies = compute_document_frequencies(
        pa.array(["«Éclat», éclat; a", "", "A-b"])
    )
    expected = [("a", 2), ("b", 1), ("éclat", 1), ("écla*", 1), ("éclat*", 1)]
    assert_rows(pa.table(frequencies), expected)


def test_loss_gradient_matches_finite_differences():
    sample = TermSetSample(
        np.array([0, 0, 2]), np.array([0, 1, 1]), np.array([3, 5, 2])
    )
    parameters = np.array([0.4, 1.3, -0.7])
    differences = [
        (
            sample.flagged_share(parameters + step)[0]
            - sample.flagged_share(parameters - step)[0]
        )
        for step in 1e-6 * np.eye(3)
    ]
    assert sample.flagged_share(parameters)[1] == pytest.approx(
        np.array(differences) / 2e-6
    )


def test_class_prior_determines_toxicity_of_term_shared_with_unlabelled_text():
    positives = TermSetSample(np.array([0]), np.array([0]), np.array([50]))
    unlabelled = TermSetSample(np.array([0]), np.array([0]), np.array([300, 700]))
    for prior, is_toxic in ((0.3, True), (0.05, False)):
        (weight,), bias = minimise_risk(positives, unlabelled, 1, prior)
        assert bias < 0 and (weight + bias > 0) == is_toxic


def test_redundant_cooccurring_term_keeps_positive_weight():
    rows = np.array([0, 1, 1])
    terms = np.array([0, 0, 1])
    positives = TermSetSample(rows, terms, np.array([5, 45]))
    unlabelled = TermSetSample(rows, terms, np.array([10, 90, 900]))
    (dominant_weight, redundant_weight), _ = minimise_risk(
        positives, unlabelled, 2, 0.1
    )
    assert dominant_weight > redundant_weight > 1.5


def test_detects_insults_at_any_position_and_retains_edge_case_rows(spark, tmp_path):
    positive_df = documents(
        spark, [(n, generate_toxic_text(n), "a") for n in range(1_000, 1_060)]
    )
    mixed = [
        (n, generate_text(n, 60) if n % 5 else generate_toxic_text(n), None)
        for n in range(2_000, 3_000)
    ]
    unlabelled_df = documents(spark, mixed + make_edge_case_documents())
    fit_toxicity(positive_df, unlabelled_df, 0.19).save(spark, str(tmp_path))
    model = ToxicityModel.load(spark, str(tmp_path))

    toxic = [
        (60, f"{generate_text(0, 400_000)} wumbo", "a"),
        (61, "“ZONKHEAD”", None),
        (None, generate_toxic_text(5), "b"),
    ]
    retained_df = model.clean_documents(
        documents(spark, toxic + make_edge_case_documents())
    )
    assert_rows(retained_df, documents(spark, make_edge_case_documents()))
    scores = dict(
        to_sorted_tuples(model.with_score(unlabelled_df).select("doc_id", "score"))
    )
    assert [n for n, *_ in mixed if scores[n] >= 0.5] == list(range(2_000, 3_000, 5))
    assert 0 < scores[50] == scores[51] < 0.5


def test_heavily_duplicated_long_toxic_text_causes_no_false_negatives_or_positives(
    spark,
):
    duplicates = [f"{generate_numeric_words(9_000)} wumbo"] * 600
    clean = [generate_text(n, 60) for n in range(1_000, 1_400)]
    model = fit_model(
        spark, [generate_toxic_text(n) for n in range(90)] + duplicates, clean
    )
    benign = [generate_numeric_words(9_000), generate_text(5_000, 60)]
    assert get_retained_texts(spark, model, [*INSULTS, *benign]) == set(benign)


def test_every_term_with_sufficient_support_gets_a_weight(spark):
    toxic = [f"{generate_numeric_words(9_000)} x{n}" for n in range(40)] + [
        f"wumbo y{n}" for n in range(20)
    ]
    model = fit_model(spark, toxic, [generate_text(n, 20) for n in range(600)])
    assert not {"wumbo", *generate_numeric_words(9_000).split()} - model.weights.keys()


def test_learns_rare_insult_despite_many_higher_frequency_terms(spark):
    benign = generate_numeric_words(140_000)
    toxic = [f"{benign} wumbo x{n}" for n in range(14)] + [
        f"zonkhead y{n}" for n in range(12)
    ]
    clean = [f"{benign} z{n}" for n in range(30)] + [
        generate_text(n, 20) for n in range(600)
    ]
    model = fit_model(spark, toxic, clean)
    assert get_retained_texts(spark, model, ["zonkhead", "wumbo", benign]) == {benign}


def test_loss_and_gradient_include_every_unlabelled_text(spark, monkeypatch):
    mock_minimise = mock.Mock(return_value=(np.ones(2), 0.0))
    monkeypatch.setattr(toxicity, "minimise_risk", mock_minimise)
    monkeypatch.setattr(toxicity, "BLOCK_BYTES_PER_TASK", 32, raising=False)
    positive_df = documents(spark, [(n, f"wum zok {n}", None) for n in range(20)])
    text_expr = "concat(if(id < 3001, 'wum ', ''), if(id < 7, 'zok ', ''), id) AS text"
    fit_toxicity(
        positive_df, spark.range(150_000).selectExpr("id AS doc_id", text_expr), 0.02
    )

    _, unlabelled, _, _ = mock_minimise.call_args.args
    reference = TermSetSample(
        np.array([0, 0, 1]), np.array([0, 1, 0]), np.array([7, 2_994, 146_999])
    )
    parameters = np.array([0.4, 1.3, -0.7])
    actual, expected = (
        np.hstack(s.flagged_share(parameters)) for s in (unlabelled, reference)
    )
    assert actual == pytest.approx(expected, rel=1e-9)


def test_flags_no_documents_without_positive_examples(spark):
    empty_df = documents(spark, [])
    corpus = documents(spark, make_edge_case_documents())
    model = fit_toxicity(empty_df, corpus, 0.9)
    assert model.clean_documents(corpus).count() == len(make_edge_case_documents())
    assert model.with_score(empty_df).isEmpty()


def test_query_is_accurate_on_held_out_rows_without_label_leakage(spark, medium_folder):
    actual = to_sorted_tuples(queries.toxicity_scores(spark, medium_folder))
    labels = dict(read_test_rows(medium_folder, "labels", "doc_id", "toxic"))
    for doc_id, held_out, score, predicted in actual:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    test_pairs = np.array(
        [
            (labels[n], flag)
            for n, held_out, _, flag in actual
            if held_out and n in labels
        ]
    )
    assert np.mean(test_pairs[:, 0] == test_pairs[:, 1]) > max(
        0.93, 1 - test_pairs[:, 0].mean()
    )

    corpus = queries.corpus_table(spark, medium_folder)
    flipped_df = queries.corpus_table(spark, medium_folder, "labels").selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    rescored_df = queries.train_toxicity_model(
        corpus.repartition(3), flipped_df
    ).with_score(corpus)
    assert_rows(
        rescored_df.select("doc_id", "score"), [(n, score) for n, _, score, _ in actual]
    )
