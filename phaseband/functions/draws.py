"""Deterministic pseudorandom values derived from a row key and a seed.

Unlike ``rand()``, they are stable across repartitioning and task retries.
"""

from phaseband.functions.literals import text

DEFAULT_SEED = 42


def seeded_hash(key: str, seed: int, salt: str) -> str:
    """Hash the key to a uniform bigint. Different salts give independent values.

    The hash is one-to-one on bigint keys, so distinct bigint keys never collide.
    """
    return f"xxhash64({seed}L, {text(salt)}, {key})"


def uniform(key: str, seed: int, salt: str) -> str:
    """Hash the key to a uniform double in [0, 1)."""
    return f"(shiftrightunsigned({seeded_hash(key, seed, salt)}, 11) / {1 << 53}D)"
