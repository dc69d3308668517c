"""Near-duplicate detection for embeddings using learned binary codes and multi-index hashing.

1. Identical vectors are collapsed into one weighted node.
2. Each node is encoded with rotations fitted on a sample and indexed in every hash table.
3. Tasks compare codes within each bucket. Only nodes with a candidate are joined to their vectors.
4. Tasks rerank candidates by exact cosine similarity and emit edge counts and a spanning forest.

Each pair is assigned to the first table that retrieves it, so it is counted once. Members of a dense
cluster are near-duplicates by the triangle inequality and are linked without pairwise comparison.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phaseband.functions.draws import DEFAULT_SEED
from phaseband.llm.batches import Batches
from phaseband.llm.binary_codes import (
    CODE_WORDS,
    DenseClusters,
    HammingTables,
    Quantiser,
    fit_codes,
    normalize_vectors,
)
from phaseband.llm.bucket_join import (
    NO_GROUP,
    shuffle_by_cell,
    assign_join_cells,
    iter_pair_indices,
)
from phaseband.llm.components import SpanningForest, with_component_ids
from phaseband.llm.frames import join_lookup, hash_sample
from phaseband.operators.aggregates import summarize
from phaseband.operators.arrow import to_matrix, vector, rebatch_by_key
from phaseband.workspace import checkpoint_dataframe

VALUES_PER_CHUNK = 1 << 21

_CODE_WORD_COLUMNS = [f"word_{i}" for i in range(CODE_WORDS)]
_EDGE_SCHEMA = "node bigint, other bigint, n_links bigint"
# NaN sorts above infinity, so the bounds exclude it too.
_IS_VALID_VECTOR = """
    greatest(array_max(vector), -array_min(vector)) BETWEEN 4.9E-324D AND 1.7976931348623157E308D
    AND array_contains(vector, double('inf')) IS NOT NULL"""


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    n_tables: int = 32,
    recall: float = 0.98,
    sample_size: int = 10_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    A pair matches only if its double-precision cosine similarity is at least ``threshold``.
    ``recall`` is the approximate fraction of pairs found at the threshold; closer pairs have higher
    recall. More tables allow longer keys and therefore fewer comparisons. Codes are fitted on at
    most ``sample_size`` vectors, but all vectors are indexed.

    ``n_links`` counts the other rows matched directly, ``component_id`` is the smallest id in the
    connected component, and ``kept`` flags that row. Vectors that are null, empty or zero, or
    contain a null or non-finite value, match nothing, and vectors of different dimensions never
    match. Duplicate rows match each other. ``component_id`` is null only if all ids in the component
    are null. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("The cosine threshold must lie between 0 and 1.")
    hashed_vectors = embeddings.selectExpr(
        "vec_id", "cast(embedding AS array<double>) AS vector"
    ).selectExpr(
        "*",
        f"if({_IS_VALID_VECTOR}, array(xxhash64(vector), xxhash64(1, vector)), NULL) AS digest",
    )
    distinct_vectors = summarize(
        hashed_vectors.filter("digest IS NOT NULL"),
        ["digest"],
        vector="first(vector)",
        weight="count(*)",
    )
    nodes = checkpoint_dataframe(
        distinct_vectors.selectExpr("*", "monotonically_increasing_id() AS node")
    )

    edge_dfs = [
        nodes.selectExpr("node", "node AS other", "weight - 1 AS n_links").filter(
            "weight > 1"
        )
    ]
    for dim, _ in nodes.groupBy(F.size("vector")).count().filter("count > 1").collect():
        same_dim_nodes = nodes.filter(F.size("vector") == dim)
        sample_table = (
            hash_sample(same_dim_nodes, "digest", sample_size, seed)
            .select("vector")
            .toArrow()
        )
        sample = normalize_vectors(to_matrix(sample_table["vector"]))
        quantiser, tables = fit_codes(sample, threshold, n_tables, recall, seed)
        codes = _encode_vectors(
            same_dim_nodes, quantiser, DenseClusters.find(sample, threshold)
        )
        edge_dfs += [
            _build_dense_cluster_edges(codes),
            _find_similarity_edges(same_dim_nodes, codes, tables, threshold),
        ]
    edges = checkpoint_dataframe(reduce(DataFrame.unionByName, edge_dfs))

    edge_counts = summarize(edges, by=["node"], n_links="sum(n_links)")
    matched_nodes = nodes.select("digest", "node").join(
        edge_counts.hint("merge"), "node"
    )
    members = join_lookup(
        hashed_vectors.drop("vector"), matched_nodes, "digest", spread_by="vec_id"
    ).drop("digest")
    return with_component_ids(members, edges, "vec_id").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "component_id",
        "vec_id <=> component_id AS kept",
    )


def _encode_vectors(
    nodes: DataFrame, quantiser: Quantiser, clusters: DenseClusters
) -> DataFrame:
    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            unit_vectors = normalize_vectors(to_matrix(batch["vector"]))
            code_words = dict(
                zip(
                    _CODE_WORD_COLUMNS,
                    quantiser.encode(unit_vectors).view(np.int64).T,
                    strict=True,
                )
            )
            passthrough = {"node": batch["node"], "weight": batch["weight"]}
            yield pa.record_batch(
                {**passthrough, "party": clusters.assign(unit_vectors), **code_words}
            )

    code_fields = ", ".join(f"{word} bigint" for word in _CODE_WORD_COLUMNS)
    schema = f"node bigint, weight bigint, party int, {code_fields}"
    return checkpoint_dataframe(
        nodes.select("node", "weight", "vector").mapInArrow(encode_batches, schema)
    )


def _build_dense_cluster_edges(codes: DataFrame) -> DataFrame:
    """Connect all members of each dense cluster. Broadcasts at most ``MAX_DENSE_CLUSTERS`` rows."""
    members = codes.filter(f"party <> {NO_GROUP}")
    cluster_totals = summarize(
        members, by=["party"], other="min(node)", total="sum(weight)"
    )
    joined = members.join(F.broadcast(cluster_totals), "party")
    return joined.selectExpr("node", "other", "total - weight AS n_links")


def _find_similarity_edges(
    nodes: DataFrame, codes: DataFrame, tables: HammingTables, threshold: float
) -> DataFrame:
    masks = ", ".join(
        f"array({', '.join(f'{word}L' for word in mask)})"
        for mask in tables.masks.view(np.int64)
    )
    masked_words = ", ".join(
        f"{word} & mask[{i}]" for i, word in enumerate(_CODE_WORD_COLUMNS)
    )
    entries = codes.selectExpr(
        "*", f"posexplode(array({masks})) AS (table_no, mask)"
    ).selectExpr(
        "node",
        "party",
        "table_no",
        *_CODE_WORD_COLUMNS,
        f"xxhash64(table_no, {masked_words}) AS bucket",
    )
    cells = shuffle_by_cell(assign_join_cells(entries))
    candidates = cells.mapInArrow(
        partial(_filter_candidate_entries, tables), cells.schema
    )
    with_vectors = candidates.join(
        nodes.select("node", "weight", "vector").hint("merge"), "node"
    )
    return shuffle_by_cell(with_vectors).mapInArrow(
        partial(_rerank_candidates, tables, threshold), _EDGE_SCHEMA
    )


def _iter_candidate_pairs(tables: HammingTables, cells: pa.RecordBatch):
    codes = np.stack([vector(cells[word]) for word in _CODE_WORD_COLUMNS], axis=1).view(
        np.uint64
    )
    table_ids = vector(cells["table_no"])
    for left, right in iter_pair_indices(cells):
        is_first_match = (
            tables.first_match(codes[left] ^ codes[right]) == table_ids[left]
        )
        yield np.stack([left[is_first_match], right[is_first_match]])


def _filter_candidate_entries(tables: HammingTables, batches: Batches) -> Batches:
    for cells in rebatch_by_key(batches, "cell"):
        is_candidate = np.zeros(len(cells), bool)
        for pairs in _iter_candidate_pairs(tables, cells):
            is_candidate[pairs] = True
        yield cells.filter(is_candidate)


def _rerank_candidates(
    tables: HammingTables, threshold: float, batches: Batches
) -> Batches:
    for cells in rebatch_by_key(batches, "cell"):
        unit_vectors = normalize_vectors(to_matrix(cells["vector"]))
        weights = vector(cells["weight"])
        forest = SpanningForest(vector(cells["node"]))
        n_links = np.zeros(len(cells), np.int64)
        for pairs in _iter_candidate_pairs(tables, cells):
            n_chunks = pairs.size * unit_vectors.shape[1] // VALUES_PER_CHUNK + 1
            for chunk in np.array_split(pairs, n_chunks, axis=1):
                matches = chunk[:, np.vecdot(*unit_vectors[chunk]) >= threshold]
                np.add.at(n_links, matches.ravel(), weights[matches[::-1]].ravel())
                forest.link(*matches)
        edges = {"node": cells["node"], "other": forest.leaders(), "n_links": n_links}
        yield pa.record_batch(edges).filter(n_links > 0)
