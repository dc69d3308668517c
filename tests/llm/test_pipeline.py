"""Test the corpus pipeline stages end to end."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_test_rows,
)
from tests.llm.test_mixing import count_words, reference_targets, totals
from tests.llm.test_packing import reference_token_ids
from tests.llm.test_simhash import reference_groups
from tests.llm.test_toxicity import generate_toxic_text
from tests.support import make_df, to_sorted_tuples


def staged(spark, data_dir, rows, labels):
    """Run the pipeline stages in order and return their outputs keyed by stage name."""
    make_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    docs_df = documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars", "7 AS epoch"
    )
    input_dtypes, results = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(data_dir)).write.parquet(f"{data_dir}/{name}")
        results[name] = docs_df = spark.read.parquet(f"{data_dir}/{name}")
    return results


def test_each_stage_processes_full_output_of_previous_stage(spark, tmp_path):
    clean = make_edge_case_documents() + [
        (n, generate_text(n, 50), "a") for n in range(1_000, 1_200)
    ]
    toxic = [(n, generate_toxic_text(n), "b") for n in range(2_000, 2_060)]
    labels = [(row[0], int(row in toxic)) for row in (clean + toxic)[::2]] + [
        (3, None),
        (None, 1),
    ]
    results = staged(spark, tmp_path, clean + toxic, labels)
    filtered, exact_deduped, near_deduped, mixed = (
        to_sorted_tuples(df.select("doc_id", "text", "source"))
        for df in list(results.values())[:-1]
    )
    assert Counter(filtered) == Counter(clean)
    assert Counter(exact_deduped) == Counter(
        {row for row in clean if row[0] not in (40, 41, 50)}
    )
    groups = zip(exact_deduped, reference_groups(exact_deduped), strict=True)
    assert (
        near_deduped
        == [row for row, (doc_id, _, group_id) in groups if doc_id == group_id]
        != exact_deduped
    )

    targets = reference_targets(
        totals((source, count_words(text)) for _, text, source in near_deduped)
    )
    words_by_source = totals((source, count_words(text)) for _, text, source in mixed)
    assert all(
        abs(words_by_source[source] - target) <= 0.5
        for source, target in targets.items()
    )
    assert results["mixing"].filter("n_chars <> length(text) OR epoch <> 7").isEmpty()
    tokens_by_doc = totals(
        to_sorted_tuples(results["packing"].select("doc_id", "length"))
    )
    assert tokens_by_doc == totals(
        (doc_id, len(reference_token_ids(text)) + 1) for doc_id, text, _ in mixed
    )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert all(df.isEmpty() for df in staged(spark, tmp_path, [], []).values())


def test_run_packs_subset_of_input_documents(spark, small_folder):
    packed_doc_ids = {
        doc_id
        for doc_id, *_ in to_sorted_tuples(corpus_pipeline.run(spark, small_folder))
    }
    assert len(packed_doc_ids) > 80 and packed_doc_ids < {
        doc_id for (doc_id,) in read_test_rows(small_folder, "documents", "doc_id")
    }
