"""Z-score and min-max scaling, fitted with a single aggregation and applied as a projection."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame

from phaseband.functions.literals import number, quoted
from phaseband.functions.numbers import finite_or_null


def statistics_expr(value: str) -> str:
    """Build the aggregate expressions for both scaling methods. Missing values must be null."""
    # Merging partial aggregates leaves floating-point error. Force 0 for a constant column so that
    # it is not divided by that error.
    stddev_expr = f"if(min({value}) = max({value}), 0D, stddev_pop({value}))"
    return f"""count({value}) AS n_values, count(*) - count({value}) AS n_missing,
               avg({value}) AS mean_value, {stddev_expr} AS deviation,
               min({value}) AS min_value, max({value}) AS max_value"""


@dataclass(frozen=True)
class ColumnStatistics:
    """Statistics of a column's non-missing values. If there are none, only the counts are set."""

    n_values: int
    n_missing: int
    mean_value: float | None
    deviation: float | None
    min_value: float | None
    max_value: float | None


def column_statistics(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStatistics]:
    """Compute statistics for each column in a single pass."""
    finite_df = df.selectExpr(
        *(
            f"{finite_or_null(f'double({quoted(name)})')} AS {quoted(name)}"
            for name in columns
        )
    )
    stats_row = finite_df.selectExpr(
        *(f"struct({statistics_expr(quoted(name))})" for name in columns)
    ).first()
    return {
        name: ColumnStatistics(*values)
        for name, values in zip(columns, stats_row, strict=True)
    }


@dataclass(frozen=True)
class Scaler:
    """Scales each column to (value - center) / spread, unclipped; a spread of 0 is treated as 1.

    A column with no values at fit time has no center or spread, and scales to null.
    """

    columns: list[str]
    centers: list[float | None]
    spreads: list[float | None]

    @classmethod
    def fit_standard(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit a z-score scaler with the population stddev. MLlib uses the sample stddev."""
        column_stats = column_statistics(df, columns).values()
        centers = [
            stats.mean_value if stats.deviation else stats.min_value
            for stats in column_stats
        ]
        return cls(list(columns), centers, [stats.deviation for stats in column_stats])

    @classmethod
    def fit_minmax(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit a min-max scaler to [0, 1]. A constant column scales to 0, where MLlib gives 0.5."""
        column_stats = column_statistics(df, columns).values()
        spreads = [
            stats.max_value - stats.min_value if stats.n_values else None
            for stats in column_stats
        ]
        return cls(list(columns), [stats.min_value for stats in column_stats], spreads)

    def scaled(self) -> list[str]:
        """Build the scaling expression for each column. Missing values scale to null."""
        return [
            f"(({finite_or_null(quoted(name))} - {number(center)}) / {number(spread or 1)})"
            for name, center, spread in zip(
                self.columns, self.centers, self.spreads, strict=True
            )
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns of a batch or streaming DataFrame with their scaled values."""
        scaled_exprs = dict(zip(self.columns, self.scaled(), strict=True))
        return df.selectExpr(
            *(
                f"{scaled_exprs.get(name, quoted(name))} AS {quoted(name)}"
                for name in df.columns
            )
        )

    def to_json(self) -> dict:
        """Return a JSON-serializable dict from which ``Scaler(**data)`` restores the scaler."""
        return asdict(self)
