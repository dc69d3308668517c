"""Binary codes for vectors by iterative quantisation (ITQ; Gong and Lazebnik, 2011).

All models here are fitted on a bounded sample and are small enough to ship in a task closure.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

from phaseband.llm.bucket_join import NO_GROUP

CODE_WORDS = 4
CODE_BITS = 64 * CODE_WORDS
MAX_KEY_BITS = 48
ROTATION_ITERATIONS = 30
CALIBRATION_PAIRS = 4096
RADIUS_QUANTILE = 0.998

DENSE_CLUSTER_PROBES = 1024
MIN_DENSE_CLUSTER_SAMPLES = 16
MAX_DENSE_CLUSTERS = 64


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, avoiding overflow and underflow. Zero rows stay zero."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors, -exponents)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)


@dataclass(frozen=True)
class Quantiser:
    """Maps a unit vector to the signs of its centred and rotated principal components."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> Self:
        """Fit enough randomly initialised rotations of up to 64 components to fill a code."""
        n_rows, dim = sample.shape
        # Shrink the mean: it is noisy in small samples, where centring would split near-duplicates.
        centre = sample.sum(axis=0) / (n_rows + dim)
        centred = sample - centre
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -64:]
        components = (centred @ axes).astype(np.float32)
        n_rotations = math.ceil(CODE_BITS / axes.shape[1])
        rotations = [learn_rotation(components, rng) for _ in range(n_rotations)]
        return cls(centre, (axes @ np.hstack(rotations))[:, :CODE_BITS])

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as ``CODE_WORDS`` unsigned 64-bit words."""
        return np.packbits(
            (unit_vectors - self.centre) @ self.projection > 0, axis=1
        ).view(np.uint64)


def learn_rotation(
    components: np.ndarray,
    rng: np.random.Generator,
    n_iterations: int = ROTATION_ITERATIONS,
) -> np.ndarray:
    """Fit an ITQ rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    dim = components.shape[1]
    rotation = np.linalg.qr(rng.standard_normal((dim, dim), components.dtype)).Q
    for _ in range(n_iterations):
        u, _, vt = np.linalg.svd(components.T @ np.copysign(1, components @ rotation))
        rotation = u @ vt
    return rotation


@dataclass(frozen=True)
class HammingTables:
    """Multi-index hash tables: candidate pairs share a key and lie within a Hamming radius."""

    masks: np.ndarray
    radius: int

    @classmethod
    def calibrated(
        cls,
        code_diffs: list[np.ndarray],
        n_tables: int,
        recall: float,
        rng: np.random.Generator,
    ) -> Self:
        """Build tables with the longest keys that reach ``recall`` on every set of code pairs."""
        radius = max(
            np.quantile(_hamming_weights(diffs), RADIUS_QUANTILE)
            for diffs in code_diffs
        )
        n_permutations = math.ceil(n_tables * MAX_KEY_BITS / CODE_BITS)
        bit_order = np.concatenate(
            [rng.permutation(CODE_BITS) for _ in range(n_permutations)]
        )
        for key_bits in range(MAX_KEY_BITS, 0, -1):
            masks = np.zeros((n_tables, CODE_BITS), bool)
            np.put_along_axis(
                masks, bit_order[: n_tables * key_bits].reshape(n_tables, -1), True, 1
            )
            tables = cls(np.packbits(masks, axis=1).view(np.uint64), math.ceil(radius))
            if all(
                np.mean(tables.first_match(diffs) >= 0) >= recall
                for diffs in code_diffs
            ):
                return tables
        return cls(np.zeros((1, CODE_WORDS), np.uint64), CODE_BITS)

    def first_match(self, code_diffs: np.ndarray) -> np.ndarray:
        """Return the index of the first table matching each XORed code pair, or -1 if none does."""
        first_table = np.full(len(code_diffs), -1)
        unmatched = np.flatnonzero(_hamming_weights(code_diffs) <= self.radius)
        for table_id, mask in enumerate(self.masks):
            key_differs = (code_diffs[unmatched] & mask).any(axis=1)
            first_table[unmatched[~key_differs]] = table_id
            unmatched = unmatched[key_differs]
        return first_table


@dataclass(frozen=True)
class DenseClusters:
    """Large clusters tight enough that every pair of members meets the similarity threshold."""

    centres: np.ndarray
    min_cosine: float

    @classmethod
    def find(cls, sample: np.ndarray, threshold: float) -> Self:
        """Find clusters in the densest sample regions, with a radius of half the threshold angle."""
        probe_chunks = np.array_split(sample[:DENSE_CLUSTER_PROBES], 16)
        n_neighbours = np.concatenate(
            [(chunk @ sample.T >= threshold).sum(axis=1) for chunk in probe_chunks]
        )
        centres = []
        unassigned = np.ones(len(sample), bool)
        for probe in np.argsort(-n_neighbours, kind="stable"):
            if (
                unassigned[probe]
                and n_neighbours[probe] >= MIN_DENSE_CLUSTER_SAMPLES
                and len(centres) < MAX_DENSE_CLUSTERS
            ):
                is_neighbour = sample @ sample[probe] >= threshold
                centres.append(sample[is_neighbour].mean(axis=0))
                unassigned &= ~is_neighbour
        min_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
        return cls(
            normalize_vectors(np.reshape(centres, (-1, sample.shape[1]))), min_cosine
        )

    def assign(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first cluster containing each vector, or ``NO_GROUP``."""
        if not len(self.centres):
            return np.full(len(unit_vectors), NO_GROUP, np.int32)
        in_cluster = unit_vectors @ self.centres.T >= self.min_cosine
        return np.where(
            in_cluster.any(axis=1), in_cluster.argmax(axis=1), NO_GROUP
        ).astype(np.int32)


def fit_codes(
    sample: np.ndarray, threshold: float, n_tables: int, recall: float, seed: int
) -> tuple[Quantiser, HammingTables]:
    """Fit the quantiser on 75% of the unit vectors and calibrate the hash tables on the rest.

    Held-out vectors are rotated by exactly the threshold angle, in random directions and towards
    other vectors. These are the hardest pairs that must be found; closer pairs have higher recall.
    """
    rng = np.random.default_rng(seed)
    quantiser = Quantiser.fit(np.delete(sample, np.s_[::4], axis=0), rng)
    probes = rng.choice(sample[::4], CALIBRATION_PAIRS)
    noise = rng.standard_normal(probes.shape)
    code_diffs = []
    for directions in (noise, rng.choice(sample, CALIBRATION_PAIRS) + 1e-6 * noise):
        orthogonal = normalize_vectors(
            directions - probes * np.vecdot(directions, probes)[:, None]
        )
        rotated = threshold * probes + math.sqrt(1 - threshold**2) * orthogonal
        code_diffs.append(quantiser.encode(probes) ^ quantiser.encode(rotated))
    return quantiser, HammingTables.calibrated(code_diffs, n_tables, recall, rng)


def _hamming_weights(codes: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes).sum(axis=1)
