"""Mix sources to target weights, with an exact word budget for each source.

Each source is repeated for as many full epochs as its budget allows. For the remainder, its
documents are ordered by a hash and selected until their cumulative size reaches the budget. The
plan stores only that cutoff for each source, so the texts themselves are never sorted.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phaseband.functions.draws import DEFAULT_SEED, seeded_hash
from phaseband.functions.literals import array_literal
from phaseband.llm.frames import (
    DOCUMENT_KEY,
    join_lookup,
    nest_row,
    unnest_row,
    with_prefix_sum,
)
from phaseband.operators.aggregates import summarize, create_summary_df
from phaseband.operators.ordering import with_sorted_index
from phaseband.workspace import checkpoint_dataframe

_SPACE = r"[\x20\x09-\x0D]"
_LETTER = r"[^\x20\x09-\x0D]"
# Wrap the join key in a struct so that null sources match each other.
_SOURCE_KEY = "named_struct('name', string(source))"


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan holding the document sizes and each source's target and cutoff."""

    documents: DataFrame
    sizes: DataFrame
    sources: DataFrame
    seed: int

    def allotments(self) -> DataFrame:
        """Return the word allocation for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        ``taken`` is the number of words the document contributes across all epochs.
        """
        partial_epoch_words = (
            "CASE WHEN draw < cut THEN size WHEN draw = cut THEN cut_words ELSE 0 END"
        )
        return join_lookup(
            self.sizes, self.sources, "source_key", spread_by="draw"
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            f"n_epochs * size + {partial_epoch_words} AS taken",
            "source_key.name AS source",
        )

    def mixed_documents(self) -> DataFrame:
        """Return each document once for every zero-based ``epoch`` it contributes words to.

        The text at a source's cutoff is truncated after its last sampled word. An existing
        ``epoch`` column is replaced; all other columns are preserved.
        """
        non_blank = self.documents.filter(f"text RLIKE r'{_LETTER}'")
        keyed = nest_row(
            non_blank, source_key=_SOURCE_KEY, draw=_sampling_hash(self.seed)
        )
        n_copies = "n_epochs + if(draw < cut OR draw = cut AND cut_words > 0, 1, 0)"
        exploded = join_lookup(
            keyed, self.sources, "source_key", spread_by="draw"
        ).selectExpr("*", f"posexplode(array_repeat(0, int({n_copies}))) AS (epoch, _)")
        words = f"split(row.text, r'(?<={_LETTER})(?={_SPACE})')"
        truncated_text = f"array_join(slice({words}, 1, int(cut_words)), '')"
        text = f"if(draw = cut AND epoch = n_epochs, {truncated_text}, row.text)"
        return unnest_row(exploded, text=text, epoch="epoch")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = DEFAULT_SEED,
) -> MixPlan:
    """Allocate ``share`` times the total word count across ``source`` values by weight.

    ``weights`` maps each source to a weight, or is a table of ``source`` and ``weight``; sources
    without a weight are not sampled. Each target is capped at ``max_epochs`` times the source size,
    and the excess is redistributed by weight. Each source contributes exactly its target, rounded
    to whole words.

    Words are delimited by ASCII whitespace; texts with no words are never sampled. Null is a valid
    source, and ids may be null or duplicated. Duplicate rows are all counted. If the cutoff falls
    on them they split the remaining budget equally, which can fall short by up to one word per row.
    The result depends on the rows and the seed, not on partitioning or row order.
    """
    if share < 0 or not 0 < max_epochs < math.inf:
        raise ValueError(
            "The share must not be negative, and the epochs positive and finite."
        )
    if isinstance(weights, Mapping):
        schema = "source string, weight double"
        weights = create_summary_df(
            documents.sparkSession, list(weights.items()), schema
        )
    sizes = checkpoint_dataframe(
        documents.selectExpr(
            "doc_id",
            f"{_SOURCE_KEY} AS source_key",
            f"{_sampling_hash(seed)} AS draw",
            f"bigint(regexp_count(coalesce(text, ''), r'{_LETTER}+')) AS size",
        )
    )
    source_weights = summarize(
        weights, [f"{_SOURCE_KEY} AS source_key"], weight="sum(weight)"
    )
    totals = checkpoint_dataframe(
        summarize(sizes, by=["source_key"], source_size="sum(size)")
        .join(source_weights, "source_key", "left")
        .selectExpr(
            "source_key",
            "source_size",
            "greatest(double(weight), 0D) AS weight",
            f"source_size * {float(max_epochs)}D AS ceiling",
        )
    )
    budgets = totals.selectExpr(
        "source_key",
        "source_size",
        f"least(weight * {_solve_words_per_weight(totals, share)}D, ceiling) AS target",
        "least(bigint(round(target)), floor(ceiling)) AS budget",
        "budget div greatest(source_size, 1) AS n_epochs",
        "budget - n_epochs * source_size AS rest",
    )
    return MixPlan(
        documents,
        sizes,
        budgets.join(_find_partial_epoch_cutoffs(sizes, budgets), "source_key", "left"),
        seed,
    )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` in code point order, null last."""
    sources = documents.selectExpr("string(source) AS source").distinct()
    indexed_sources = with_sorted_index(sources, F.asc_nulls_last("source"), "position")
    weights = array_literal([float(weight) for weight in cycle], "double")
    return indexed_sources.selectExpr(
        "source", f"{weights}[int(position % {len(cycle)})] AS weight"
    )


def _solve_words_per_weight(totals: DataFrame, share: float) -> float:
    """Solve for words per unit weight by water-filling, so uncapped sources absorb the excess."""
    words_per_weight = 0.0
    while True:
        is_capped = f"weight > 0 AND weight * {words_per_weight}D >= ceiling"
        remaining_words, uncapped_weight = totals.selectExpr(
            f"{float(share)}D * sum(source_size) - sum(if({is_capped}, ceiling, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return words_per_weight
        words_per_weight = remaining_words / uncapped_weight


def _find_partial_epoch_cutoffs(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return each source's partial-epoch cutoff hash and the words sampled per row at that hash."""
    words_by_hash = summarize(
        sizes, by=["source_key", "draw"], words="sum(size)", n_rows="count(*)"
    )
    prefix_sums = with_prefix_sum(
        words_by_hash, ["source_key"], "draw", "words", "earlier"
    )
    return (
        join_lookup(
            prefix_sums,
            budgets.select("source_key", "rest"),
            "source_key",
            "draw",
            is_stored=True,
        )
        .filter("earlier < rest AND rest <= earlier + words")
        .selectExpr(
            "source_key", "draw AS cut", "(rest - earlier) div n_rows AS cut_words"
        )
    )


def _sampling_hash(seed: int) -> str:
    return seeded_hash(DOCUMENT_KEY, seed, "mix")
