"""Grouping and unpivoting with SQL expressions."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phaseband.functions.literals import text


def summarize(
    rows: DataFrame, /, by: Sequence[str] = (), **aggregates: str
) -> DataFrame:
    """Group by the expressions in ``by`` and compute one column per named aggregate."""
    agg_columns = [
        F.expr(f"{expression} AS {name}") for name, expression in aggregates.items()
    ]
    return rows.groupBy(*map(F.expr, by)).agg(*agg_columns)


def unpivot(
    rows: DataFrame,
    id_cols: Sequence[str],
    values: Mapping[str, str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot the named expressions in ``values`` into rows of ``name_col`` and ``value_col``."""
    stack_args = ", ".join(
        f"{text(label)}, {expression}" for label, expression in values.items()
    )
    return rows.selectExpr(
        *id_cols, f"stack({len(values)}, {stack_args}) AS ({name_col}, {value_col})"
    )


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order_by: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked from 1 in ``rank_col``.

    Spark applies the limit on the map side too, so even a heavily skewed group shuffles at most
    ``limit`` rows per task.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY {order_by}) AS {rank_col}"
    return rows.selectExpr("*", rank_expr).where(f"{rank_col} <= {limit}")


def create_summary_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from data already on the driver, such as a learning curve."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def mark_best(
    summary_df: DataFrame, order_by: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_best``, true for the top-ranked row of each group. Assumes groups are small."""
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    return summary_df.selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY {order_by}) = 1 AS is_best",
    )
