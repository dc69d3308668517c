"""Detect near-duplicate documents using SimHash and deletion-variant signatures.

Fingerprints are split into ``d // 2 + 1`` segments, so any pair within Hamming distance ``d`` has a
segment that differs by at most one bit. Each segment is indexed once per bit, with that bit as a
wildcard. Candidate pairs are joined on signature and verified on all 64 bits. The search has no
false negatives.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from phaseband.llm.batches import Batches, limit_arrow_batch_size
from phaseband.llm.bucket_join import (
    NO_GROUP,
    shuffle_by_cell,
    assign_join_cells,
    iter_pair_indices,
)
from phaseband.llm.components import SpanningForest, with_component_ids
from phaseband.llm.frames import DOCUMENT_KEY, TEXT_BYTES, filter_documents
from phaseband.operators.arrow import vector, rebatch_by_key
from phaseband.operators.sizing import num_shuffle_partitions
from phaseband.workspace import checkpoint_dataframe

HASH_SEED = 42
BYTES_AT_ONCE = 1 << 20

_WHITE_SPACE = re.compile(rb"\s|\Z")


def cluster_by_simhash(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``document_key`` for each input row.

    Documents are connected if their bigint fingerprints differ in at most ``max_distance`` bits,
    and ``component_id`` is the smallest id in the connected component. Null, empty and blank texts
    have fingerprint 0 and are clustered like any other text. Duplicate rows are preserved.
    ``component_id`` is null only if every id in the component is null. Texts are never truncated.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "A shingle needs a word, and the distance must lie between 0 and 63."
        )
    texts = documents.selectExpr(
        f"{DOCUMENT_KEY} AS document_key", f"{TEXT_BYTES} AS text"
    )
    fingerprinted = limit_arrow_batch_size(texts).mapInArrow(
        partial(_fingerprint_batches, shingle_words),
        "document_key struct<id: bigint, text_hash: bigint>, node bigint",
    )
    members = checkpoint_dataframe(fingerprinted).selectExpr(
        "document_key.id AS doc_id", "*"
    )
    nodes = (
        members.select("node")
        .distinct()
        .repartition(num_shuffle_partitions(members), "node")
    )
    cells = shuffle_by_cell(
        assign_join_cells(
            generate_signatures(checkpoint_dataframe(nodes), max_distance)
        )
    )
    edges = cells.mapInArrow(
        partial(_verify_candidate_pairs, max_distance), "node bigint, other bigint"
    )
    return with_component_ids(members, edges, "doc_id").selectExpr(
        "doc_id", "node AS fingerprint", "component_id", "document_key"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the full row with the smallest id in each ``cluster_by_simhash`` cluster."""
    clusters = cluster_by_simhash(documents, shingle_words, max_distance)
    return filter_documents(
        documents, clusters.selectExpr("*", "doc_id <=> component_id AS kept")
    )


def generate_signatures(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Generate join entries for the single-wildcard variants of each segment of ``node``.

    The wildcard is encoded as a 0 bit, so all variants that mask a 0 equal the segment itself and
    share one entry, which halves the index. Two variants that both mask a 1 need not be compared:
    their segments are either equal, and already paired, or two bits apart.
    """
    n_segments = max_distance // 2 + 1
    segment_bounds = pairwise(64 * i // n_segments for i in range(n_segments + 1))
    variants = ", ".join(
        f"{low}, {_bigint_literal((1 << high) - (1 << low))}, {_bigint_literal(wildcard)}"
        for low, high in segment_bounds
        for wildcard in (0, *(1 << bit for bit in range(low, high)))
    )
    stack_expr = f"stack({64 + n_segments}, {variants}) AS (segment, mask, wildcard)"
    return (
        fingerprints.selectExpr("node", stack_expr)
        .filter("node & wildcard = wildcard")
        .selectExpr(
            "node",
            "xxhash64(segment, node & mask & ~wildcard) AS bucket",
            f"if(wildcard = 0, {NO_GROUP}, 0) AS party",
        )
    )


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), signed=True)


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles chunk by chunk. A non-blank text under ``size`` words is a single shingle."""
    words, start, n_words = [], 0, 0
    while start < len(text):
        end = _WHITE_SPACE.search(text, start + BYTES_AT_ONCE).end()
        chunk_words = text[start:end].lower().split()
        words = words[max(len(words) - size + 1, 0) :] + chunk_words
        start, n_words = end, n_words + len(chunk_words)
        yield map(
            b" ".join, zip(*(words[offset:] for offset in range(size)), strict=False)
        )
    if 0 < n_words < size:
        yield iter([b" ".join(words)])


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in batches:
        fingerprints = [
            compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield batch.drop_columns("text").append_column(
            "node", pa.array(fingerprints, pa.int64())
        )


def _verify_candidate_pairs(max_distance: int, batches: Batches) -> Batches:
    for cells in rebatch_by_key(batches, "cell"):
        nodes = vector(cells["node"])
        bits = nodes.view(np.uint64)
        forest = SpanningForest(nodes)
        for left, right in iter_pair_indices(cells):
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            forest.link(left[is_match], right[is_match])
        roots = forest.leaders()
        yield pa.record_batch({"node": nodes, "other": roots}).filter(roots != nodes)


def _bigint_literal(bits: int) -> str:
    return f"{int.from_bytes(bits.to_bytes(8), signed=True)}L"
