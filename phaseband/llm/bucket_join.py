"""A skew-aware self equi-join that evaluates pairs inside tasks without materialising them as rows.

An *entry* has a bigint ``node``, a bigint join key ``bucket`` and an int group id ``party``. Entries
in the same bucket pair up unless they are in the same group; ``NO_GROUP`` entries pair with all.
Large buckets are split into blocks, and each block pair that can produce a match gets its own join
*cell*. This spreads large buckets across tasks while generating every pair exactly once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from phaseband.llm.batches import expand_counts, find_run_ends
from phaseband.llm.frames import join_lookup
from phaseband.operators.aggregates import summarize
from phaseband.operators.arrow import run_starts, vector
from phaseband.operators.sizing import num_shuffle_partitions

NO_GROUP = -1
BLOCK_ROWS = 1024
SAMPLES_PER_BLOCK = 32
PAIRS_AT_ONCE = 1 << 15


def assign_join_cells(entries: DataFrame) -> DataFrame:
    """Replicate each entry to its join cells, replacing ``bucket`` with ``cell`` and ``side``.

    A bucket's largest group gets dedicated blocks that are never paired with each other, so a
    bucket dominated by one group is processed in linear time.

    Most buckets hold a single entry, so exact counts would shuffle the index a second time. Bucket
    sizes are estimated from a sample of nodes instead, which affects only load balancing.
    """
    sample_modulus = max(BLOCK_ROWS // SAMPLES_PER_BLOCK, 1)
    sample = entries.filter(f"pmod(xxhash64(node), {sample_modulus}) = 0")
    size_estimates = summarize(
        sample, by=["bucket", "party"], size=f"{sample_modulus} * count(*)"
    )
    group_size = f"if(party = {NO_GROUP}, NULL, size)"
    block_layouts = summarize(
        size_estimates.filter(f"size > {BLOCK_ROWS}"),
        by=["bucket"],
        main_party=f"max_by(party, {group_size})",
        n_main=f"ceil(max({group_size}) / {BLOCK_ROWS})",
        n_mixed=f"ceil((sum(size) - coalesce(max({group_size}), 0)) / {BLOCK_ROWS})",
    )
    n_mixed = "greatest(n_mixed, 1L)"
    n_main = "coalesce(n_main, 0)"
    replicated = join_lookup(
        entries, block_layouts, "bucket", spread_by="node"
    ).selectExpr(
        *entries.columns,
        f"""if(party = main_party, {n_mixed} + pmod(hash(node), n_main),
               pmod(hash(node), {n_mixed})) AS block""",
        f"explode(sequence(0, {n_mixed} + if(party = main_party, 0, {n_main}) - 1)) AS partner",
    )
    return replicated.selectExpr(
        "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS cell",
        "tinyint(sign(block - partner)) AS side",
        "* EXCEPT (bucket, block, partner)",
    )


def shuffle_by_cell(cells: DataFrame) -> DataFrame:
    """Repartition entries by cell and sort them into the order ``iter_pair_indices`` expects."""
    partitioned = cells.repartition(num_shuffle_partitions(cells), "cell")
    return partitioned.sortWithinPartitions("cell", "party", "node")


def iter_pair_indices(cells: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all pairs in bounded chunks. The batch must hold complete cells."""
    cell, group, side = (vector(cells[name]) for name in ("cell", "party", "side"))
    row_indices = np.arange(len(cells))
    first_match = np.where(
        group == NO_GROUP, row_indices + 1, find_run_ends(cell, group)
    )
    n_matches = find_run_ends(cell) - first_match
    chunk_starts = np.flatnonzero(run_starts(np.cumsum(n_matches) // PAIRS_AT_ONCE))
    for chunk in np.split(row_indices, chunk_starts[1:]):
        indices, offsets = expand_counts(n_matches[chunk])
        left = chunk[indices]
        right = first_match[left] + offsets
        is_valid_pair = side[left] + side[right] == 0
        yield left[is_valid_pair], right[is_valid_pair]
