"""Task-local prefix-free parsing (Boucher et al., 2019) and the suffix order it induces.

A *trigger* is a string whose minimum rolling hash is at its first or last position. This depends
only on its bytes, so no phrase suffix longer than a trigger is a prefix of another. Unlike
hash-modulo selection, it also bounds the gap between triggers: every *window*, a substring of the
search length, contains a complete trigger. A *phrase* runs from just after one trigger's start to
the next trigger's end. Its *context* is the phrase plus as much of the following parse as is covered
by the windows that start in the phrase.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from phaseband.operators.arrow import run_starts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parser for finding duplicate substrings of ``window`` bytes."""

    window: int

    @property
    def hashed_bytes(self) -> int:
        return min(8, self.window - 1)

    @property
    def max_gap(self) -> int:
        """Maximum distance between the starts of two consecutive triggers."""
        return (self.window - self.hashed_bytes + 1) // 2

    @property
    def trigger_bytes(self) -> int:
        return self.max_gap + self.hashed_bytes

    def phrases(self, data: bytes, lengths: np.ndarray) -> pd.DataFrame:
        """Return the phrases in which windows start, given concatenated texts and their lengths.

        Each row has the ``text`` index, the ``start`` offset in ``data``, the byte count before the
        trigger (``lead``) and ``n_windows``. Every window of every text starts in exactly one phrase.
        """
        triggers = self._triggers(data)
        ends = np.cumsum(lengths)
        text_indices = np.searchsorted(ends, triggers, side="right")
        starts = np.maximum(
            np.append(0, triggers[:-1] + 1), (ends - lengths)[text_indices]
        )
        n_windows = np.minimum(triggers, ends[text_indices] - self.window) - starts + 1
        columns = {
            "text": text_indices,
            "start": starts,
            "lead": triggers - starts,
            "n_windows": n_windows,
        }
        return pd.DataFrame(
            {name: column[n_windows > 0] for name, column in columns.items()}
        )

    def repeated_windows(
        self, contexts: Sequence[bytes], trigger_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the windows that also occur in another context.

        Entry ``[i, lookback]`` refers to the window starting ``lookback`` bytes before the trigger
        of context ``i``.

        Because the parse is prefix-free, corpus suffixes sort by dictionary suffix and then by the
        following parse suffix. Each dictionary suffix therefore maps to one block of the corpus
        suffix array, and a window is a duplicate if it shares a long enough prefix with a neighbour
        in its block.
        """
        sizes = np.fromiter(map(len, contexts), np.int64)
        triggers = self.max_gap + np.cumsum(sizes) - sizes + trigger_offsets
        data = np.frombuffer(
            b"".join([bytes(self.max_gap), *contexts, bytes(self.window)]), "u1"
        )
        parse_order, lcp_lengths = _argsort_with_lcp(
            sliding_window_view(data, self.window)[triggers]
        )
        triggers = triggers[parse_order]
        trigger_offsets = trigger_offsets[parse_order]
        min_lookback = trigger_offsets + self.window - sizes[parse_order]

        is_repeated = np.zeros((len(contexts), self.max_gap), bool)
        parse_ranks = np.arange(len(contexts))
        suffix_ranks = np.cumsum(lcp_lengths < self.trigger_bytes)
        for lookback in range(self.max_gap):
            parse_runs = np.cumsum(lcp_lengths < self.window - lookback)
            has_full_window = min_lookback[parse_ranks] <= lookback
            ranks = parse_ranks[has_full_window]
            is_repeated[parse_order[ranks], lookback] = _is_duplicate(
                suffix_ranks[has_full_window], parse_runs[ranks]
            )

            # Prepend one byte to each dictionary suffix; sort by that byte, then by previous order.
            is_active = (trigger_offsets[parse_ranks] > lookback) & _is_duplicate(
                suffix_ranks
            )
            parse_ranks = parse_ranks[is_active]
            suffix_ranks = suffix_ranks[is_active]
            first_bytes = data[triggers[parse_ranks] - lookback - 1]
            order = np.argsort(first_bytes, kind="stable")
            parse_ranks = parse_ranks[order]
            suffix_ranks = np.cumsum(
                run_starts(first_bytes[order], suffix_ranks[order])
            )
        return is_repeated

    def _triggers(self, data: bytes) -> np.ndarray:
        n_hashes = len(data) - self.hashed_bytes + 1
        byte_windows = np.ndarray(n_hashes, "<u8", data + bytes(8), strides=1)
        hashes = (
            byte_windows * (_HASH_MULTIPLIER << (64 - 8 * self.hashed_bytes)) >> 32
        ).astype(np.uint32)
        rolling_min, span = hashes, 1
        while step := min(span, self.max_gap + 1 - span):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        endpoint_min = np.minimum(hashes[: -self.max_gap], hashes[self.max_gap :])
        return np.flatnonzero(endpoint_min == rolling_min)


def _argsort_with_lcp(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and longest common prefix (LCP) array of equal-length byte strings."""
    order = np.argsort(rows.view(f"V{rows.shape[1]}").ravel())
    mismatches = np.diff(rows[order], axis=0) != 0
    return order, np.append(
        0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1])
    )


def _is_duplicate(*columns: np.ndarray) -> np.ndarray:
    is_run_start = run_starts(*columns)
    return ~(is_run_start & np.roll(is_run_start, -1))
