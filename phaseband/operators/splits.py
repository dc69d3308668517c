"""Train/validation/test splits and cross-validation folds.

All splits depend only on a unique bigint key and a seed, never on other columns or the file layout.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from phaseband.functions.draws import DEFAULT_SEED, uniform
from phaseband.functions.literals import array_literal
from phaseband.operators.ordering import RowOrder

HELD_OUT_FRACTION = 0.2
N_FOLDS = 3


@dataclass(frozen=True)
class Split:
    """A DataFrame with a unique ``key`` and a ``split`` column, plus each split's row count."""

    rows: DataFrame
    key: str
    sizes: dict[str, int]

    def part(self, name: str) -> DataFrame:
        """Return the rows of the ``train``, ``validation`` or ``test`` split."""
        return self.rows.filter(f"split = '{name}'")


def held_out_size(n_rows: int, share: float = HELD_OUT_FRACTION) -> int:
    """Return ``n_rows * share`` rounded up, using exact arithmetic for any row count."""
    if not 0 <= share < 1:
        raise ValueError(f"The held-out share must be at least 0 and below 1: {share}")
    return math.ceil(n_rows * Fraction(str(share)))


def fold_sizes(n_rows: int, n_folds: int = N_FOLDS) -> list[int]:
    """Return fold sizes that differ by at most one row, largest first."""
    base_size, remainder = divmod(n_rows, n_folds)
    return [base_size + (fold < remainder) for fold in range(n_folds)]


def shuffle_split(
    df: DataFrame,
    key: str,
    test_share: float = HELD_OUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a random ``shuffle_index``, and a ``split`` that is ``test`` for the lowest indexes."""
    order = RowOrder.shuffled(df, key, seed)
    is_test = f"shuffle_index < {held_out_size(order.n_rows, test_share)}"
    return order.indexed("shuffle_index").selectExpr(
        "*", f"if({is_test}, 'test', 'train') AS split"
    )


def hold_out(
    df: DataFrame,
    key: str,
    test_share: float = HELD_OUT_FRACTION,
    validation_share: float = 0,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Split like ``shuffle_split``, but omit the index to avoid repartitioning the rows.

    The last ``validation_share`` of the non-test rows, in the same random order, are assigned to
    ``validation``.
    """
    order = RowOrder.shuffled(df, key, seed)
    n_test = held_out_size(order.n_rows, test_share)
    n_validation = held_out_size(order.n_rows - n_test, validation_share)
    n_train = order.n_rows - n_test - n_validation
    return _split_by_sizes(
        df, key, order, {"test": n_test, "train": n_train, "validation": n_validation}
    )


def hold_out_tail(
    df: DataFrame, key: str, validation_share: float = HELD_OUT_FRACTION
) -> Split:
    """Split like ``tail_split``, but omit the index to avoid repartitioning the rows."""
    order = RowOrder.by(df, key)
    n_validation = held_out_size(order.n_rows, validation_share)
    return _split_by_sizes(
        df,
        key,
        order,
        {"train": order.n_rows - n_validation, "validation": n_validation},
    )


def stable_split(
    df: DataFrame,
    key: str,
    test_share: float = HELD_OUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` that depends only on each row's key and the seed.

    Split sizes are approximate, but a row's assignment never changes with the rest of the data.
    """
    is_test = f"{uniform(key, seed, 'stable split')} < {test_share}"
    return df.selectExpr("*", f"if({is_test}, 'test', 'train') AS split")


def tail_split(
    df: DataFrame, key: str, validation_share: float = HELD_OUT_FRACTION
) -> DataFrame:
    """Add a ``sample_index`` by key, and a ``split`` that is ``validation`` for the last rows."""
    order = RowOrder.by(df, key)
    n_train = order.n_rows - held_out_size(order.n_rows, validation_share)
    split_expr = f"if(sample_index < {n_train}, 'train', 'validation') AS split"
    return order.indexed("sample_index").selectExpr("*", split_expr)


def contiguous_folds(df: DataFrame, key: str, n_folds: int = N_FOLDS) -> DataFrame:
    """Add a zero-based ``fold`` that divides the rows into contiguous, ascending key ranges."""
    order = RowOrder.by(df, key)
    return df.selectExpr(
        "*", f"{order.run_number(fold_sizes(order.n_rows, n_folds))} AS fold"
    )


def training_folds(
    df: DataFrame,
    key: str,
    n_folds: int = N_FOLDS,
    test_share: float = HELD_OUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, int]:
    """Return the training rows of ``hold_out`` with a ``fold`` column, and their count.

    Folds are contiguous in the random order that ``hold_out`` uses.
    """
    order = RowOrder.shuffled(df, key, seed)
    n_test = held_out_size(order.n_rows, test_share)
    n_train = order.n_rows - n_test
    bucket_expr = order.run_number([n_test, *fold_sizes(n_train, n_folds)])
    return df.selectExpr("*", f"{bucket_expr} - 1 AS fold").filter("fold >= 0"), n_train


def _split_by_sizes(
    df: DataFrame, key: str, order: RowOrder, sizes: dict[str, int]
) -> Split:
    split_expr = f"{array_literal(list(sizes), 'string')}[{order.run_number(list(sizes.values()))}]"
    return Split(df.selectExpr("*", f"{split_expr} AS split"), key, sizes)
