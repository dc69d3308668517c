"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Positives are confirmed toxic documents. Unlabelled text is a mixture in which the fraction
``prior`` is toxic. The risk on clean text is estimated as the negative-class loss on the unlabelled
data minus ``prior`` times the negative-class loss on the positives. The estimate is clipped at
zero, since a negative value indicates overfitting (Kiryo et al., 2017).

The model is linear in binary term features with non-negative weights, so padding an insult with
harmless text cannot lower its score. Terms are selected by document frequency over the whole
corpus after deduplication, since duplicates add no evidence. Every term that meets the evidence
threshold is selected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phaseband.functions.draws import DEFAULT_SEED, uniform
from phaseband.llm.batches import Batches, split_batches_by_size, limit_arrow_batch_size
from phaseband.llm.frames import DOCUMENT_KEY, TEXT, join_lookup, nest_row, unnest_row
from phaseband.llm.terms import compute_document_frequencies, find_term_occurrences
from phaseband.operators.aggregates import summarize
from phaseband.operators.arrow import sum_over_partitions, vector
from phaseband.sources.files import Document
from phaseband.workspace import checkpoint_dataframe

BYTES_AT_ONCE = 2 << 20
BLOCK_BYTES_PER_TASK = 16 << 20

MIN_EXAMPLES_PER_TERM = 2
MIN_EVIDENCE = 6.0

N_STEPS = 400
LEARNING_RATE = 0.1
SHRINKAGE = 0.02

_TEXT_HASH_EXPR = "xxhash64(text) AS text_hash"
_BLOCK_SCHEMA = "rows binary, terms binary, counts binary"


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: a text's logit is ``bias`` plus the weights of its distinct terms."""

    weights: dict[str, float]
    bias: float

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest saved model from ``folder``."""
        return cls(**Document(spark, folder).load())

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as human-readable JSON."""
        Document(spark, folder).save(vars(self))

    def with_score(self, documents: DataFrame, name: str = "score") -> DataFrame:
        """Add or replace the column ``name`` with each document's toxicity score from 0 to 1.

        The score uses the full text and no other column. Null and empty texts score the same as
        a text with no known terms.
        """
        terms = pa.array(list(self.weights), pa.string())
        weights = np.fromiter(self.weights.values(), np.float64)
        bias = self.bias

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            logits = [np.empty(0)]
            for batch in split_batches_by_size(
                [pa.record_batch({"text": texts})], "text", BYTES_AT_ONCE
            ):
                row_indices, term_indices = find_term_occurrences(batch["text"], terms)
                logits.append(
                    bias + np.bincount(row_indices, weights[term_indices], len(batch))
                )
            return pa.array(_sigmoid(np.concatenate(logits)))

        return limit_arrow_batch_size(documents).withColumn(name, score(F.expr(TEXT)))

    def clean_documents(
        self, documents: DataFrame, threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with all their original columns."""
        scored_df = self.with_score(nest_row(documents, text="text"))
        return unnest_row(scored_df.filter(F.col("score") < threshold))


def fit_toxicity(
    positive_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    max_positives: int = 50_000,
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Fit a model on confirmed toxic documents and unlabelled ones with toxic fraction ``prior``.

    Document frequencies are computed over both tables in full. Weights are fitted on all
    unlabelled rows and a random sample of at most ``max_positives`` positives, of which only the
    term indices are collected. Null texts are treated as empty, and ids are used only for
    sampling. Texts are deduplicated for term selection but not for fitting. With no positives or
    a prior of 0 nothing is toxic; with no discriminative terms, every text scores the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share between 0 and 1.")
    columns = (f"{DOCUMENT_KEY} AS document_key", f"{TEXT} AS text")
    positive_df = checkpoint_dataframe(positive_df.selectExpr(*columns))
    unlabelled_df = limit_arrow_batch_size(unlabelled_df.selectExpr(*columns))
    n_positives = positive_df.count()
    n_unlabelled = unlabelled_df.count()
    prior = _clip_probability(prior if n_positives else 0)
    terms = []
    if n_positives and n_unlabelled:
        terms = _select_discriminative_terms(
            *_deduplicate_training_data(positive_df, unlabelled_df, prior)
        )
    if not len(terms):
        return ToxicityModel({}, math.log(prior / (1 - prior)))
    positives = _sample_term_sets(
        positive_df, terms, max_positives / n_positives, max_positives, seed
    )
    weights, bias = minimise_risk(
        positives, DistributedTermSets(unlabelled_df, terms), len(terms), prior
    )
    term_weights = zip(terms.to_pylist(), weights.tolist(), strict=True)
    return ToxicityModel(
        {term: weight for term, weight in term_weights if weight > 0}, bias
    )


class TermSetSample(NamedTuple):
    """Distinct term sets as sparse (row, term) index pairs, with a document count for each set."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def flagged_share(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score (the negative-class sigmoid loss) and its gradient."""
        logits = parameters[-1] + np.bincount(
            self.rows, parameters[self.terms], len(self.counts)
        )
        scores = _sigmoid(logits)
        sample_weights = self.counts / self.counts.sum()
        logit_grads = sample_weights * scores * (1 - scores)
        term_grads = np.bincount(
            self.terms, logit_grads[self.rows], len(parameters) - 1
        )
        return sample_weights @ scores, np.append(term_grads, logit_grads.sum())


class DistributedTermSets:
    """The distinct term sets of a corpus and their counts, stored on the executors.

    Each row holds a block of sets as packed arrays, so a pass only copies raw bytes to Python.
    """

    def __init__(self, texts_df: DataFrame, terms: pa.Array):
        term_sets_df = texts_df.select("text").mapInArrow(
            partial(_list_terms, terms), "terms array<int>"
        )
        blocks = checkpoint_dataframe(
            term_sets_df.groupBy("terms")
            .count()
            .mapInArrow(_pack_blocks, _BLOCK_SCHEMA)
        )
        (total_bytes,) = blocks.selectExpr(
            "sum(length(rows) + length(terms) + length(counts))"
        ).first()
        self._blocks = checkpoint_dataframe(
            blocks.repartition(math.ceil(total_bytes / BLOCK_BYTES_PER_TASK))
        )

    def flagged_share(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the mean score over all texts and its gradient in a single pass."""
        totals = sum_over_partitions(
            self._blocks, partial(_compute_score_totals, parameters)
        )
        return totals[1] / totals[0], totals[2:] / totals[0]


def minimise_risk(
    positives: TermSetSample,
    unlabelled: TermSetSample | DistributedTermSets,
    n_terms: int,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Minimise the L2-regularised non-negative PU risk with Adam and return the weights and bias.

    Positives tend to contain several insults. A sparsity-inducing penalty would keep just enough
    terms to explain the positives, and miss texts that contain only the other insults.
    """
    parameters = np.append(np.zeros(n_terms), math.log(prior / (1 - prior)))
    l2_penalty = np.append(
        np.full(n_terms, SHRINKAGE * prior / positives.counts.sum()), 0
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, N_STEPS + 1):
        positive_score, positive_grad = positives.flagged_share(parameters)
        unlabelled_score, unlabelled_grad = unlabelled.flagged_share(parameters)
        negative_risk = unlabelled_score - prior * positive_score
        negative_grad = unlabelled_grad - prior * positive_grad
        risk_grad = (negative_grad if negative_risk > 0 else 0) - prior * positive_grad
        gradient = risk_grad + l2_penalty * parameters
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        parameters -= LEARNING_RATE * first_moment / (1 - 0.9**step) / scale
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])


def _deduplicate_training_data(
    positive_df: DataFrame, unlabelled_df: DataFrame, prior: float
) -> tuple[DataFrame, DataFrame, float, float]:
    """Return both tables deduplicated, the adjusted prior, and the ratio of their new sizes.

    Leaving duplicates in the corpus alone would make the insults in them look common. Each toxic
    row represents ``1 / n_copies`` of a distinct text; the mean of that weight is estimated from
    the positives.
    """
    positive_counts_df = _count_by_text_hash(positive_df)
    corpus_counts_df = _count_by_text_hash(unlabelled_df)
    n_texts, n_rows = corpus_counts_df.selectExpr("count(*)", "sum(n_copies)").first()
    joined_df = positive_counts_df.toDF("text_hash", "n_rows").join(
        corpus_counts_df, "text_hash", "left"
    )
    n_positives, texts_per_row = joined_df.selectExpr(
        "count(*)", "sum(n_rows / coalesce(n_copies, 1)) / sum(n_rows)"
    ).first()
    return (
        _deduplicate_texts(positive_df, positive_counts_df),
        _deduplicate_texts(unlabelled_df, corpus_counts_df),
        _clip_probability(prior * n_rows * texts_per_row / n_texts),
        n_positives / n_texts,
    )


def _count_by_text_hash(texts_df: DataFrame) -> DataFrame:
    return checkpoint_dataframe(
        summarize(texts_df, by=[_TEXT_HASH_EXPR], n_copies="count(*)")
    )


def _deduplicate_texts(texts_df: DataFrame, hash_counts_df: DataFrame) -> DataFrame:
    """Return the distinct texts, comparing full text only for rows with a repeated hash."""
    hashed_df = texts_df.selectExpr("*", _TEXT_HASH_EXPR)
    joined_df = join_lookup(
        hashed_df,
        hash_counts_df.filter("n_copies > 1"),
        "text_hash",
        spread_by="document_key",
    )
    deduplicated_df = joined_df.filter("n_copies IS NOT NULL").select("text").distinct()
    return joined_df.filter("n_copies IS NULL").select("text").union(deduplicated_df)


def _select_discriminative_terms(
    positive_df: DataFrame, unlabelled_df: DataFrame, prior: float, size_ratio: float
) -> pa.Array:
    """Select terms by a likelihood-ratio test of toxic-only versus class-independent occurrence."""
    candidates_df = _aggregate_term_counts(positive_df, "in_examples").filter(
        f"in_examples >= {MIN_EXAMPLES_PER_TERM}"
    )
    counts_df = candidates_df.join(
        _aggregate_term_counts(unlabelled_df, "in_corpus").hint("merge"), "term", "left"
    )
    # Poisson log-likelihood ratio for the term's count among the positives.
    expected_count = F.expr("coalesce(in_corpus, 0)") * size_ratio
    log_likelihood_ratio = -F.col("in_examples") * math.log(prior) - expected_count * (
        1 / prior - 1
    )
    selected_terms = (
        counts_df.filter(log_likelihood_ratio >= MIN_EVIDENCE).select("term").toArrow()
    )
    return selected_terms["term"].combine_chunks().sort()


def _aggregate_term_counts(texts_df: DataFrame, name: str) -> DataFrame:
    partial_counts_df = texts_df.select("text").mapInArrow(
        _count_terms, "term string, n_texts bigint"
    )
    return summarize(partial_counts_df, by=["term"], **{name: "sum(n_texts)"})


def _sample_term_sets(
    texts_df: DataFrame, terms: pa.Array, share: float, size: int, seed: int
) -> TermSetSample:
    draws_df = texts_df.selectExpr(
        f"{uniform('document_key', seed, 'sample')} AS draw", "text"
    )
    sampled_df = draws_df.filter(f"draw < {share}").mapInArrow(
        partial(_list_terms, terms), "draw double, terms array<int>"
    )
    sets = (
        sampled_df.orderBy("draw")
        .limit(size)
        .groupBy("terms")
        .count()
        .orderBy("terms")
        .toArrow()
    )
    return _to_sample(sets["terms"].combine_chunks(), sets["count"].combine_chunks())


def _to_sample(sets: pa.Array, counts: pa.Array) -> TermSetSample:
    return TermSetSample(
        *map(vector, (sets.value_parent_indices(), sets.flatten(), counts))
    )


def _pack_blocks(sets: Batches) -> Batches:
    for batch in sets:
        arrays = _to_sample(batch["terms"], batch["count"])._asdict().items()
        yield pa.record_batch(
            {name: [array.astype(np.int64).tobytes()] for name, array in arrays}
        )


def _compute_score_totals(
    parameters: np.ndarray, blocks: Batches
) -> Iterator[np.ndarray]:
    """Yield each block's document count, its score sum, and the gradient of that sum."""
    for row in (row for batch in blocks for row in batch.to_pylist()):
        block = TermSetSample(
            **{name: np.frombuffer(packed, np.int64) for name, packed in row.items()}
        )
        yield block.counts.sum() * np.hstack([1, *block.flagged_share(parameters)])


def _count_terms(batches: Batches) -> Batches:
    return (
        compute_document_frequencies(batch["text"])
        for batch in split_batches_by_size(batches, "text", BYTES_AT_ONCE)
    )


def _list_terms(terms: pa.Array, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "text", BYTES_AT_ONCE):
        row_indices, term_indices = find_term_occurrences(batch["text"], terms)
        offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        term_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), term_indices.astype(np.int32)
        )
        yield batch.drop_columns("text").append_column("terms", term_lists)


def _clip_probability(share: float) -> float:
    return min(max(share, 1e-9), 1 - 1e-9)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
