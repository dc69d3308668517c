"""Pack tokenised documents into sequences of several context lengths (tiers).

Documents are hash-partitioned into pools of a few megabytes, each packed independently:

1. *Route.* Split each document into as many full sequences of the longest tier as possible, and
   assign the remainder to the shortest tier that fits it.
2. *Pack and fill.* From the longest tier down, start a sequence with each segment of the tier and
   fill the remaining space from that tier and shorter ones. Split a segment only if none fits.
3. *Balance.* Across all pools, group each tier's sequences into training steps and assign them to
   ranks so that every rank has roughly the same attention cost.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from phaseband.functions.draws import DEFAULT_SEED, seeded_hash
from phaseband.llm.batches import Batches, limit_arrow_batch_size
from phaseband.llm.frames import (
    DOCUMENT_KEY,
    TEXT,
    nest_row,
    unnest_row,
    with_prefix_sum,
)
from phaseband.llm.tokens import TokenEncoder
from phaseband.operators.sizing import num_shuffle_partitions
from phaseband.workspace import checkpoint_dataframe

SEQUENCE_LENGTH_TIERS = (256, 512, 1024, 2048)
POOLS_PER_TASK = 32

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "tier": pa.int32(),
        "pieces": pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS])),
        "ids": pa.binary(),
    }
)


class DocumentSegment(NamedTuple):
    """A contiguous token span of the document at index ``document`` in its pool."""

    document: int
    start: int
    length: int


def pack_documents(
    documents: DataFrame,
    encoder: TokenEncoder,
    end_id: int,
    tiers: Sequence[int] = SEQUENCE_LENGTH_TIERS,
    pool_bytes: int = 4 << 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``tier``, ``pieces`` and ``ids``.

    ``end_id`` is appended to each document's token ids, so a null or empty text is one token. Every
    token of every row belongs to exactly one segment: duplicate rows are packed as often as they
    occur, null ids stay null, and text length is unlimited. ``pieces`` lists each segment's
    ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens`` and ``offset`` in the
    sequence. ``ids`` holds the tokens as unpadded little-endian uint32 values. All sequences except
    the last of a pool have exactly their tier's length. The result does not depend on input
    partitioning or row order.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1:
        raise ValueError("Tiers must be positive numbers of tokens.")
    hash_expr = seeded_hash(DOCUMENT_KEY, seed, "pool")
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT} AS text", f"{hash_expr} AS draw"
    )
    (n_bytes,) = documents.selectExpr(
        "coalesce(sum(octet_length(text)), 0) + count(*)"
    ).first()
    n_pools = max(math.ceil(n_bytes / pool_bytes), 1)
    end_token = np.array([end_id], np.uint32)

    def pack_partition(batches: Batches) -> Batches:
        tokenised = (
            (
                pool.as_py(),
                doc_id.as_py(),
                np.concatenate([encoder.encode(text.as_py()), end_token]),
            )
            for batch in batches
            for pool, doc_id, text in zip(
                batch["pool"], batch["doc_id"], batch["text"], strict=True
            )
        )
        for pool, pool_rows in groupby(tokenised, itemgetter(0)):
            sequence_ids = count(pool << 32)
            for doc_ids, token_ids in _split_pool(pool_rows, pool_bytes):
                yield _build_sequence_batch(doc_ids, token_ids, tiers, sequence_ids)

    return (
        limit_arrow_batch_size(texts)
        .selectExpr("*", f"pmod(draw, {n_pools}) AS pool")
        .repartition(
            max(num_shuffle_partitions(texts), n_pools // POOLS_PER_TASK), "pool"
        )
        .sortWithinPartitions("pool", "draw")
        .mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))
    )


def balance_steps(
    sequences: DataFrame,
    n_ranks: int = 8,
    tokens_per_rank: int = 1 << 15,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add or replace columns for each sequence's ``step`` within its tier and its ``rank``.

    A step is a random sample from one tier that gives each rank ``tokens_per_rank`` tokens, or one
    sequence if that is more; only a tier's last step is smaller. Within a step, sequences are
    assigned to ranks in snake order by attention cost, the sum of their squared segment lengths.
    All columns are checkpointed and shuffled, so drop ``ids`` first if only the schedule is needed.
    """
    with_cost = nest_row(
        checkpoint_dataframe(sequences),
        tier="tier",
        draw=seeded_hash("sequence_id", seed, "step"),
        cost="aggregate(pieces, 0L, (total, piece) -> total + piece.length * piece.length)",
    )
    position_in_step = (
        "row_number() OVER (PARTITION BY tier, step ORDER BY cost DESC, draw) - 1"
    )
    scheduled = (
        with_prefix_sum(with_cost, ["tier"], "draw", "1L", "place")
        .selectExpr(
            "*",
            f"place div ({n_ranks} * greatest({tokens_per_rank} div tier, 1)) AS step",
        )
        .selectExpr("*", f"({position_in_step}) % {2 * n_ranks} AS turn")
    )
    return unnest_row(
        scheduled, step="step", rank=f"least(turn, {2 * n_ranks - 1} - turn)"
    )


def pack_tiers(
    doc_lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[DocumentSegment]]]:
    """Yield the tier and segments of each packed sequence. ``tiers`` must be ascending."""
    max_length = tiers[-1]
    pending = _PendingSegments(max_length)
    for doc_index, length in enumerate(doc_lengths):
        for start in range(0, length, max_length):
            pending.add(
                DocumentSegment(doc_index, start, min(max_length, length - start))
            )
    for tier, shorter_tier in pairwise([*reversed(tiers), 0]):
        while (length := pending.longest(tier)) > shorter_tier:
            segments = [pending.take(length)]
            gap = tier - length
            while gap and (segment := pending.filler(gap)):
                segments.append(segment)
                gap -= segment.length
            yield tier, segments


class _PendingSegments:
    """Segments not yet packed, indexed by length. Each tier covers a range of lengths."""

    def __init__(self, max_length: int):
        self._pieces = [[] for _ in range(max_length + 1)]
        self._stocked = np.zeros(max_length + 1, bool)

    def add(self, segment: DocumentSegment) -> None:
        self._pieces[segment.length].append(segment)
        self._stocked[segment.length] = True

    def take(self, length: int) -> DocumentSegment:
        self._stocked[length] = len(self._pieces[length]) > 1
        return self._pieces[length].pop()

    def longest(self, limit: int) -> int:
        """Return the longest pending segment length up to ``limit``, or 0 if there is none."""
        length = limit - int(self._stocked[limit::-1].argmax())
        return length if self._stocked[length] else 0

    def filler(self, gap: int) -> DocumentSegment | None:
        """Pop a segment to fill ``gap``, or return None if no segments remain.

        Prefer an exact fit, then one of a pair of lengths that sum to the gap, then the longest
        segment that fits. If none fits, split the shortest segment.
        """
        available = self._stocked
        if available[gap]:
            return self.take(gap)
        pair_lengths = np.flatnonzero(available[:gap] & available[gap:0:-1])
        if length := int(pair_lengths[-1]) if len(pair_lengths) else self.longest(gap):
            return self.take(length)
        if not available.any():
            return None
        doc_index, start, length = self.take(int(available.argmax()))
        self.add(DocumentSegment(doc_index, start + gap, length - gap))
        return DocumentSegment(doc_index, start, gap)


def _split_pool(
    pool_rows: Iterable[tuple], max_tokens: int
) -> Iterator[tuple[list, list]]:
    """Yield a pool's document ids and tokens, in chunks if duplicate rows make it oversized."""
    doc_ids, token_ids, n_tokens = [], [], 0
    for _, doc_id, tokens in pool_rows:
        if n_tokens >= max_tokens:
            yield doc_ids, token_ids
            doc_ids, token_ids, n_tokens = [], [], 0
        doc_ids.append(doc_id)
        token_ids.append(tokens)
        # Per-document overhead takes about as much memory as 128 tokens.
        n_tokens += max(len(tokens), 128)
    yield doc_ids, token_ids


def _build_sequence_batch(
    doc_ids: list,
    token_ids: list[np.ndarray],
    tiers: Sequence[int],
    sequence_ids: Iterator[int],
) -> pa.RecordBatch:
    rows = []
    for tier, segments in pack_tiers([len(tokens) for tokens in token_ids], tiers):
        segment_metadata, token_slices, offset = [], [], 0
        for doc_index, start, length in segments:
            segment_metadata.append(
                (doc_ids[doc_index], start, length, len(token_ids[doc_index]), offset)
            )
            token_slices.append(token_ids[doc_index][start : start + length])
            offset += length
        token_bytes = np.concatenate(token_slices, dtype="<u4").tobytes()
        rows.append((next(sequence_ids), tier, segment_metadata, token_bytes))
    return pa.record_batch(list(map(list, zip(*rows, strict=True))), _SEQUENCE_SCHEMA)
