"""Blocks of cells routed to a node, packed so that Spark shuffles thousands of cells per row."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from phaseband.models.bins import SlotLayout
from phaseband.operators.arrow import Batches

NODE_BLOCK_SCHEMA = (
    "id bigint, is_probe boolean, size bigint, cell_slots binary, figures binary"
)

CELLS_PER_BATCH = 1 << 16


class NodeBlock(NamedTuple):
    """Cells assigned to node ``id``, with one array column per cell.

    For training samples, ``figures`` holds the sample statistics. For probes (cells to be scored),
    it holds one identifying value per cell.
    """

    id: int
    is_probe: bool
    cell_slots: np.ndarray
    figures: np.ndarray

    def size(self) -> int:
        """Return the number of cells."""
        return self.figures.shape[1]


def packed(blocks: Iterable[NodeBlock]) -> Batches:
    """Serialize blocks to Arrow batches with ``NODE_BLOCK_SCHEMA``."""
    for chunk in chunk_by_size(blocks, NodeBlock.size, CELLS_PER_BATCH):
        yield pa.record_batch(
            {
                "id": [block.id for block in chunk],
                "is_probe": [block.is_probe for block in chunk],
                "size": [block.size() for block in chunk],
                "cell_slots": [block.cell_slots.tobytes() for block in chunk],
                "figures": [block.figures.tobytes() for block in chunk],
            }
        )


def unpack_node_block(row: dict, slots: SlotLayout) -> NodeBlock:
    """Deserialize a block from a row with ``NODE_BLOCK_SCHEMA``."""
    cell_slots = np.frombuffer(row["cell_slots"], slots.dtype).reshape(-1, row["size"])
    payload = np.frombuffer(row["figures"], np.int64).reshape(-1, row["size"])
    return NodeBlock(row["id"], row["is_probe"], cell_slots, payload)


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows as dicts, copying one at a time because they can be large."""
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()


def chunk_by_size(
    items: Iterable, size_of: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Yield chunks of consecutive items, ending each once its total reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        if (chunk_size := chunk_size + size_of(item)) >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk
