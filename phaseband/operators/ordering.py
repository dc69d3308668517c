"""Row positions and running totals without a window over a whole table or a whole group.

Rows are bucketed into sort key ranges of roughly equal size. Windows run within each range, and
only one summary row per range is carried over to the next.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phaseband.functions.arrays import array_of, count_below
from phaseband.functions.draws import DEFAULT_SEED, seeded_hash
from phaseband.functions.literals import array_literal
from phaseband.operators.aggregates import summarize
from phaseband.operators.sizing import collect_bounded, num_shuffle_partitions
from phaseband.workspace import checkpoint_dataframe

MAX_RANGES = 1 << 16
ROWS_PER_RANGE = 2_000_000
RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 16


def range_bucket_expr(rows: DataFrame, keys: Sequence[str]) -> str:
    """Build an expression that buckets the bigint expressions ``keys`` into balanced ranges.

    Range boundaries are sampled and inlined as literals. The sample affects only the balance:
    a higher key never gets a lower bucket ID.
    """
    n_rows = rows.count()
    target_ranges = max(
        RANGES_PER_TASK * num_shuffle_partitions(rows), n_rows // ROWS_PER_RANGE
    )
    n_ranges = min(target_ranges, MAX_RANGES, n_rows // SAMPLES_PER_RANGE**2 + 1)
    if n_ranges == 1:
        return "0"
    sample = rows.selectExpr(f"{_sort_key(keys)} AS sort_key").sample(
        n_ranges * SAMPLES_PER_RANGE / n_rows, seed=DEFAULT_SEED
    )
    sample_table = collect_bounded(
        sample, 2 * MAX_RANGES * SAMPLES_PER_RANGE, "sampled sort keys"
    )
    boundaries = sorted(sample_table["sort_key"].to_pylist())[
        SAMPLES_PER_RANGE::SAMPLES_PER_RANGE
    ]
    return count_below(
        boundaries, "array<bigint>" if len(keys) > 1 else "bigint", _sort_key(keys)
    )


class RowOrder:
    """Consecutive zero-based positions for rows sorted by unique bigint keys."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], bucket_expr: str):
        self._keys = tuple(keys)
        self._ranged = rows.selectExpr("*", f"{bucket_expr} AS _range")
        counts = self._ranged.groupBy("_range").count().toArrow()
        sizes = dict(
            zip(counts["_range"].to_pylist(), counts["count"].to_pylist(), strict=True)
        )
        ordered_sizes = (
            sizes.get(range_id, 0) for range_id in range(max(sizes, default=0) + 1)
        )
        self._starts = list(accumulate(ordered_sizes, initial=0))
        self.n_rows = self._starts[-1]

    @classmethod
    def by(cls, rows: DataFrame, *keys: str) -> Self:
        """Order the rows by ascending keys."""
        return cls(rows, keys, range_bucket_expr(rows, keys))

    @classmethod
    def shuffled(cls, rows: DataFrame, key: str, seed: int = DEFAULT_SEED) -> Self:
        """Create a pseudorandom order that depends only on the keys and the seed."""
        hash_expr = seeded_hash(key, seed, "shuffle")
        bits = (min(MAX_RANGES, 64 * num_shuffle_partitions(rows)) - 1).bit_length()
        return cls(
            rows,
            [hash_expr],
            f"int(shiftright({hash_expr}, {64 - bits}) + {1 << (bits - 1)})",
        )

    def indexed(self, index_col: str) -> DataFrame:
        """Return the rows with their position in ``index_col``."""
        return self._ranged.selectExpr("*", f"{self._position()} AS {index_col}").drop(
            "_range"
        )

    def run_number(self, sizes: Sequence[int]) -> str:
        """Build an expression assigning rows to consecutive splits of ``sizes``, numbered from 0.

        Each row is compared with the first key of each split. Only the ranges containing those
        keys are sorted; the table itself is not shuffled.
        """
        offsets = [offset for offset in accumulate(sizes[:-1]) if offset < self.n_rows]
        if not offsets:
            return "0"
        range_ids = [bisect_right(self._starts, offset) - 1 for offset in offsets]
        first_keys = dict(
            self._ranged.filter(f"_range IN ({', '.join(map(str, range_ids))})")
            .selectExpr(f"{self._position()} AS _position", array_of(self._keys))
            .filter(f"_position IN ({', '.join(map(str, offsets))})")
            .collect()
        )
        boundaries = (
            _sort_key([f"{key}L" for key in first_keys[offset]]) for offset in offsets
        )
        comparisons = (
            f"int({_sort_key(self._keys)} >= {boundary})" for boundary in boundaries
        )
        return f"({' + '.join(comparisons)})"

    def _position(self) -> str:
        row_number_expr = (
            f"row_number() OVER (PARTITION BY _range ORDER BY {', '.join(self._keys)})"
        )
        return (
            f"{array_literal(self._starts, 'bigint')}[_range] + {row_number_expr} - 1"
        )


def with_sorted_index(rows: DataFrame, order_by: Column, index_col: str) -> DataFrame:
    """Add a zero-based row index for a sort key of any type, using a checkpointed sort."""
    sorted_df = checkpoint_dataframe(
        rows.orderBy(order_by).selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _number",
        )
    )
    partitions = sorted(
        summarize(sorted_df, ["_part"], size="count(*)", first="min(_number)").collect()
    )
    offsets = [0] * (partitions[-1][0] + 1 if partitions else 1)
    n_preceding = 0
    for partition_id, size, first_id in partitions:
        offsets[partition_id], n_preceding = n_preceding - first_id, n_preceding + size
    index_expr = f"_number + {array_literal(offsets, 'bigint')}[_part] AS {index_col}"
    return sorted_df.selectExpr("* EXCEPT (_part, _number)", index_expr)


def with_running_totals(
    rows: DataFrame, group_col: str, order_by: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each expression in ``totals``.

    ``group_col`` is a bigint column and ``order_by`` lists bigint expressions. The input is read
    several times, so checkpoint it first if it is expensive to compute.
    """
    bucketed = rows.selectExpr(
        "*", f"{range_bucket_expr(rows, [group_col, *order_by])} AS _range"
    )
    range_sums = summarize(
        bucketed,
        by=[group_col, "_range"],
        **{name: f"sum({expr})" for name, expr in totals.items()},
    )
    preceding_window = f"PARTITION BY {group_col} ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    # Only a range's first group can start in an earlier range, so at most MAX_RANGES rows are
    # broadcast.
    carryover = range_sums.selectExpr(
        group_col,
        "_range",
        f"count(*) OVER ({preceding_window}) AS _n_earlier",
        *(
            f"sum({name}) OVER ({preceding_window}) AS _carried_{name}"
            for name in totals
        ),
    ).filter("_n_earlier > 0")
    running_window = f"PARTITION BY _range, {group_col} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    return bucketed.join(
        F.broadcast(carryover), [group_col, "_range"], "left"
    ).selectExpr(
        *rows.columns,
        *(
            f"coalesce(_carried_{name}, 0) + sum({expr}) OVER ({running_window}) AS {name}"
            for name, expr in totals.items()
        ),
    )


def _sort_key(keys: Sequence[str]) -> str:
    """Combine the keys into one expression that sorts lexicographically."""
    return array_of(keys) if len(keys) > 1 else keys[0]
