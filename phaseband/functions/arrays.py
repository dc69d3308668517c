"""SQL expressions for feature, one-hot and probability vectors."""

from collections.abc import Iterable, Sequence

from phaseband.functions.literals import array_literal


def array_of(elements: Iterable[str]) -> str:
    """Combine the expressions into an array, preserving order."""
    return f"array({', '.join(elements)})"


def indicators(index: str, size: int) -> str:
    """One-hot encode a zero-based ``index`` as ``size`` doubles; all zeros if it is negative."""
    before = f"array_repeat(0D, {index})"
    after = f"array_repeat(0D, {size - 1} - {index})"
    return f"if({index} < 0, array_repeat(0D, {size}), concat({before}, array(1D), {after}))"


def argmax(values: str) -> str:
    """Return the zero-based index of the first occurrence of the maximum."""
    return f"int(array_position({values}, array_max({values})) - 1)"


def count_below(bounds: Sequence, element_type: str, value: str) -> str:
    """Count the constant ``bounds`` below ``value`` by binary search. Bounds must be ascending."""
    if not bounds:
        return "0"
    steps = array_of(str(1 << bit) for bit in reversed(range(len(bounds).bit_length())))
    bound = f"get({array_literal(bounds, element_type)}, _passed + _step - 1)"
    next_count = f"if({bound} < {value}, _passed + _step, _passed)"
    return f"aggregate({steps}, 0, (_passed, _step) -> {next_count})"
