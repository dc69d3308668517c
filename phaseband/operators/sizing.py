"""Size-aware data movement: bounded collects, size-checked broadcasts and salting of skewed keys."""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from phaseband.functions.draws import DEFAULT_SEED
from phaseband.operators.aggregates import summarize
from phaseband.workspace import checkpoint_dataframe

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20

# An input below this size is cheap to shuffle, and none of its partitions can overload a task.
SMALL_INPUT_BYTES = 256 << 20

# A skewed group is salted into slices of MAX_PROBES_PER_TASK rows. Above MAX_COPIES_IN_ONE_STEP
# slices, the other side is replicated in two stages, so that no single task writes all the copies.
MAX_PROBES_PER_TASK = 250_000
MAX_COPIES_IN_ONE_STEP = 256
SAMPLES_PER_SLICE = 1_000


def collect_bounded(rows: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a small DataFrame as an Arrow table, raising if it has more than ``limit`` rows."""
    table = rows.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"There are more than {limit:,} {description}.")
    return table


def num_cores(rows: DataFrame) -> int:
    """Return the session's default parallelism."""
    return rows.sparkSession.sparkContext.defaultParallelism


def num_shuffle_partitions(rows: DataFrame) -> int:
    """Return the larger of the session's shuffle partition count and core count."""
    return max(
        num_cores(rows), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is below ``SMALL_INPUT_BYTES``."""
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes < SMALL_INPUT_BYTES


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A large input already has enough partitions and is returned unchanged, without a shuffle.
    """
    return rows.repartition(num_cores(rows)) if is_small(rows) else rows


def broadcast_if_small(narrow_df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join for a narrow table if ``n_rows`` is small, else a sort-merge join."""
    return narrow_df.hint("broadcast" if n_rows <= MAX_BROADCAST_ROWS else "merge")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    is_stored: bool = False,
) -> DataFrame:
    """Left-join a lookup table with unique keys onto rows whose join keys may be skewed.

    The lookup is broadcast if its measured size is small. Otherwise hot keys are salted by the
    ``spread_by`` column, and only their lookup rows are replicated. The lookup is read several
    times, so it is checkpointed unless ``is_stored`` marks it as already materialized.
    """
    lookup = lookup if is_stored else checkpoint_dataframe(lookup)
    (lookup_bytes,) = lookup.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    if lookup_bytes <= max_broadcast_bytes:
        return rows.join(F.broadcast(lookup), list(keys), "left")
    rows, lookup = salt_skewed_groups(rows, lookup, keys, spread_by)
    return rows.join(lookup.hint("merge"), [*keys, "salt"], "left").drop("salt")


def salt_skewed_groups(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column that splits skewed groups of ``rows`` into task-sized slices.

    Matching rows of ``right_df`` are replicated for each salt value, so no join matches are lost.
    Other groups get salt 0 and are not replicated. Group sizes are estimated from a sample, which
    avoids shuffling all keys and affects only load balancing.
    """
    samples_per_slice = min(SAMPLES_PER_SLICE, MAX_PROBES_PER_TASK)
    sample = rows.select(*keys).sample(
        samples_per_slice / MAX_PROBES_PER_TASK, seed=DEFAULT_SEED
    )
    slice_counts = summarize(
        sample, by=keys, n_slices=f"int(ceil(count(*) / {samples_per_slice}))"
    )
    hot_keys = checkpoint_dataframe(slice_counts.where("n_slices > 1"))
    n_hot_keys, max_slices = hot_keys.selectExpr(
        "count(*)", "coalesce(max(n_slices), 1)"
    ).first()
    hot_keys = broadcast_if_small(hot_keys, n_hot_keys)
    n_slices = "coalesce(n_slices, 1)"

    # Null keys never match in the join, so those rows can go to any partition.
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salt_expr = f"if({has_null_key}, hash({spread_by}), pmod(hash({spread_by}), {n_slices})) AS salt"
    salted = rows.join(hot_keys, list(keys), "left").selectExpr(
        "* EXCEPT (n_slices)", salt_expr
    )

    step = math.isqrt(max_slices)
    first_salt_expr = f"explode(sequence(0, {n_slices} - 1, {step})) AS first_salt"
    replicated = right_df.join(hot_keys, list(keys), "left").selectExpr(
        "*", first_salt_expr
    )
    if max_slices > MAX_COPIES_IN_ONE_STEP:
        replicated = replicated.repartition(
            num_shuffle_partitions(replicated), *keys, "first_salt"
        )
    right_salt_expr = f"explode(sequence(first_salt, least(first_salt + {step}, {n_slices}) - 1)) AS salt"
    return salted, replicated.selectExpr(
        "* EXCEPT (n_slices, first_salt)", right_salt_expr
    )


def probe_groups(
    probes: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    answer: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
    most_probes: int,
    n_tasks: int,
) -> DataFrame:
    """Cogroup ``probes`` and ``members`` by ``keys`` and apply ``answer`` to each probed group.

    The caller must bound the number of members per group. Probes need a ``key`` column and are
    unbounded: skewed groups are salted unless ``most_probes`` shows that every group fits a task.
    """
    if most_probes > MAX_PROBES_PER_TASK:
        probes, members = salt_skewed_groups(probes, members, keys, spread_by="key")
        keys = [*keys, "salt"]

    def process_group(group_probes: pa.Table, group_members: pa.Table) -> pa.Table:
        return (
            answer(group_probes, group_members)
            if group_probes.num_rows
            else schema.empty_table()
        )

    def group_by_keys(df: DataFrame):
        # Re-alias the columns to avoid ambiguous references when both sides share a lineage.
        return df.toDF(*df.columns).repartition(n_tasks, *keys).groupBy(*keys)

    cogrouped = group_by_keys(probes).cogroup(group_by_keys(members))
    return cogrouped.applyInArrow(process_group, from_arrow_schema(schema))
