"""Assign rows to shards by traversing a weighted tree of regions, racks and shards.

At each level, every child is scored as ``ln(u) / weight``, with ``u`` derived from a hash of the
row's key and the child's name. The highest score is selected, as in CRUSH (Weil et al., 2006). A
child's selection probability is proportional to its weight, and its score is independent of its
siblings. When weights change, rows therefore move only into or out of the reweighted subtrees.
Implemented entirely in Spark SQL.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from hashlib import blake2b
from itertools import product
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phaseband.functions.draws import DEFAULT_SEED, seeded_hash
from phaseband.functions.literals import array_literal
from phaseband.llm.frames import nest_row, unnest_row, with_prefix_sum

TOPOLOGY_LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True)
class Shard:
    """A topology leaf. ``expansion`` numbers the extension that added it, or is 0 if original."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    expansion: int = 0

    @property
    def path(self) -> tuple:
        """The path from the root to this shard, with one node per level."""
        return (self.expansion, self.region), self.rack, self.number


@dataclass(frozen=True)
class Topology:
    """An unordered set of shards. A rack's or region's weight is the sum of its shard weights."""

    shards: tuple[Shard, ...]

    def __post_init__(self):
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Two shards have the same number.")
        weights = [shard.weight for shard in self.shards]
        if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
            raise ValueError(
                "Weights must be finite and not negative, and one must be positive."
            )

    @classmethod
    def regular(
        cls, n_regions: int, racks_per_region: int, shards_per_rack: int
    ) -> Self:
        """Build a topology of equally weighted shards, numbered from 0."""
        locations = product(
            range(n_regions), range(racks_per_region), range(shards_per_rack)
        )
        return cls(
            tuple(
                Shard(number, f"region-{region}", f"rack-{rack}")
                for number, (region, rack, _) in enumerate(locations)
            )
        )

    def extended(self, *added_shards: Shard) -> Self:
        """Return a topology with additional shards, without moving rows between existing shards.

        New shards are scored in a separate branch. Simply increasing an existing rack's weight
        would also move rows into that rack's existing shards.
        """
        expansion = max(shard.expansion for shard in self.shards) + 1
        new_shards = (replace(shard, expansion=expansion) for shard in added_shards)
        return replace(self, shards=(*self.shards, *new_shards))

    def reweighted(self, weights: dict[int, float]) -> Self:
        """Return a topology with weights updated by shard number; a weight of 0 drains a shard."""
        updated_shards = (
            replace(s, weight=weights.get(s.number, s.weight)) for s in self.shards
        )
        return replace(self, shards=tuple(updated_shards))


def with_shard(
    df: DataFrame,
    topology: Topology,
    key: str = "doc_id",
    name: str = "shard",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each row's shard number as column ``name``, replacing it if it already exists.

    Assignment depends only on the ``key`` expression, the topology and the seed. Equal keys,
    including nulls, map to the same shard. No shuffle is required.
    """
    keyed = nest_row(df, draw=seeded_hash(key, seed, "shard"))
    return unnest_row(_route_to_shards(keyed, topology), **{name: "shard"})


def assign_shards(
    df: DataFrame,
    topology: Topology,
    key: str = "doc_id",
    order_key: str = "doc_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Slots are ordered by a hash of ``order_key``, which randomizes each shard for training. Rows
    with duplicate or null keys are retained and get distinct slots. Existing ``shard`` and ``slot``
    columns are replaced, all others pass through unchanged, and empty input returns no rows.
    """
    hash_exprs = {
        "draw": seeded_hash(key, seed, "shard"),
        "turn": seeded_hash(order_key, seed, "slot"),
    }
    sharded = _route_to_shards(nest_row(df, **hash_exprs), topology)
    with_slots = with_prefix_sum(sharded, ["shard"], "turn", "1L", "slot")
    return unnest_row(with_slots, shard="shard", slot="slot")


def _route_to_shards(df: DataFrame, topology: Topology) -> DataFrame:
    """Replace the ``draw`` hash column with the ``shard`` it maps to."""
    df, parents = df.withColumn("node", F.lit(0)), [()]
    for depth in range(1, len(TOPOLOGY_LEVELS) + 1):
        weights = Counter()
        for shard in sorted(topology.shards, key=lambda shard: shard.path):
            weights[shard.path[:depth]] += shard.weight
        children = +weights
        df = df.withColumn("node", F.expr(_select_weighted_child(parents, children)))
        parents = list(children)
    shard_numbers = array_literal([path[-1] for path in parents], "int")
    # Keep the shard non-nullable, or a join on it would repeat the traversal for its null check.
    return df.selectExpr(
        "* EXCEPT (draw, node)", f"coalesce({shard_numbers}[node], -1) AS shard"
    )


def _select_weighted_child(
    parents: Sequence[tuple], weights: dict[tuple, float]
) -> str:
    """Build a SQL expression for the index in ``weights`` of the top-scoring child of ``node``."""
    children_by_parent = {parent: [] for parent in parents}
    for position, (path, weight) in enumerate(weights.items()):
        path_hash = int.from_bytes(
            blake2b(json.dumps(path).encode(), digest_size=7).digest()
        )
        children_by_parent[path[:-1]].append(
            {"position": position, "name": path_hash, "weight": float(weight)}
        )
    children_type = "array<struct<position: int, name: bigint, weight: double>>"
    children = (
        f"{array_literal(list(children_by_parent.values()), children_type)}[node]"
    )
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64(draw, child.name), 11) + 1) / {1 << 53}D"
    )
    score_expr = (
        f"struct(ln({uniform_expr}) / child.weight AS bid, child.position AS position)"
    )
    return f"array_max(transform({children}, child -> {score_expr})).position"
