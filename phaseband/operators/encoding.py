"""One-hot encoding of application types and feature encoding for the bandwidth models."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from phaseband.functions.arrays import array_of, indicators
from phaseband.functions.literals import array_literal, quoted
from phaseband.operators.scaling import Scaler
from phaseband.operators.sizing import collect_bounded
from phaseband.session import run_concurrently
from phaseband.sources.schemas import APPLICATION, MEASURES

log = logging.getLogger(__name__)

# Cardinality limit for categorical columns, since each category adds a feature to every row.
MAX_CATEGORIES = 65_536


@dataclass(frozen=True)
class Categories:
    """One-hot encoder for the distinct values of a column.

    Values are sorted by code point with null last. No category is dropped.
    """

    column: str
    values: list[str | None]

    @classmethod
    def fit(cls, df: DataFrame, column: str = APPLICATION) -> Self:
        """Collect the distinct values. If the column is missing, warn and use no categories."""
        if column not in df.columns:
            log.warning("The input has no column %s; its encoding is skipped.", column)
            return cls(column, [])
        distinct_df = df.selectExpr(f"{quoted(column)} AS value").distinct()
        values = collect_bounded(distinct_df, MAX_CATEGORIES, f"values of {column}")[
            "value"
        ]
        return cls(
            column, sorted(values.to_pylist(), key=lambda value: (value is None, value))
        )

    def names(self) -> list[str]:
        """Return the one-hot feature names."""
        return [
            f"{self.column}_{'nan' if value is None else value}"
            for value in self.values
        ]

    def position(self) -> str:
        """Return a SQL expression for the zero-based category index, or -1 for unseen values."""
        if not self.values:
            return "-1"
        values_expr = array_literal(self.values, "string")
        null_index = self.values.index(None) if None in self.values else -1
        return f"coalesce(int(array_position({values_expr}, {quoted(self.column)})) - 1, {null_index})"

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the one-hot ``indicators`` and the ``indicator_name`` of the active category.

        If the column is missing, log a warning and leave the indicators empty.
        """
        if self.values and self.column not in df.columns:
            return self.fit(df, self.column).transform(df)
        return df.selectExpr("*", f"{self.position()} AS _position").selectExpr(
            *map(quoted, df.columns),
            f"get({array_literal(self.names(), 'string')}, _position) AS indicator_name",
            f"{indicators('_position', len(self.values))} AS indicators",
        )

    def to_json(self) -> dict:
        """Serialize to a dict that can be restored with ``Categories(**data)``."""
        return asdict(self)


@dataclass(frozen=True)
class InputEncoder:
    """Encodes a measurement as model features: z-scores followed by the one-hot category.

    Spark operators exchange a compact form, ``measures`` and the ``category`` index, so shuffle
    size does not grow with the number of categories.
    """

    scaler: Scaler
    categories: Categories

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        measure_cols: Sequence[str] = MEASURES,
        category_col: str = APPLICATION,
    ) -> Self:
        """Fit the scaler and the one-hot encoder on ``df``."""
        scaler, categories = run_concurrently(
            df.sparkSession,
            lambda: Scaler.fit_standard(df, measure_cols),
            lambda: Categories.fit(df, category_col),
        )
        return cls(scaler, categories)

    def portable(self) -> Self:
        """Return a simplified copy that any consumer can apply without special cases.

        Every measure has a center and a positive spread, and null is removed from the categories.
        """
        centers = [center or 0.0 for center in self.scaler.centers]
        spreads = [spread or 1.0 for spread in self.scaler.spreads]
        values = [value for value in self.categories.values if value is not None]
        scaler = replace(self.scaler, centers=centers, spreads=spreads)
        return replace(
            self, scaler=scaler, categories=replace(self.categories, values=values)
        )

    @property
    def n_measures(self) -> int:
        """The number of scaled numeric features."""
        return len(self.scaler.columns)

    @property
    def n_inputs(self) -> int:
        """The total number of features, including one-hot indicators."""
        return self.n_measures + len(self.categories.values)

    def names(self) -> list[str]:
        """Return the feature names in order."""
        return [*self.scaler.columns, *self.categories.names()]

    def measures(self) -> str:
        """Return a SQL expression for the z-scores, with 0 for nulls and zero-variance columns."""
        return array_of(
            f"coalesce({scaled_expr}, 0D)" if spread else "0D"
            for scaled_expr, spread in zip(
                self.scaler.scaled(), self.scaler.spreads, strict=True
            )
        )

    def encode(self, df: DataFrame, key: str, *extra_exprs: str) -> DataFrame:
        """Encode each row as ``key``, ``measures`` and ``category``, plus ``extra_exprs``."""
        return df.selectExpr(
            f"{key} AS key",
            f"{self.measures()} AS measures",
            f"{self.categories.position()} AS category",
            *extra_exprs,
        )

    def features(self) -> str:
        """Return a SQL expression for the dense feature vector of an encoded row."""
        return (
            f"concat(measures, {indicators('category', len(self.categories.values))})"
        )

    def to_json(self) -> dict:
        """Serialize the fitted state to a dict, with the ordered feature names for consumers."""
        return {**asdict(self), "names": self.names()}

    @classmethod
    def from_json(cls, data: dict) -> Self:
        """Restore an encoder from the output of ``to_json``."""
        return cls(Scaler(**data["scaler"]), Categories(**data["categories"]))
