"""DataFrame helpers shared by the corpus operators, all implemented in plain Spark SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phaseband.functions.draws import uniform
from phaseband.operators.aggregates import summarize
from phaseband.operators.sizing import lookup_join, num_shuffle_partitions
from phaseband.workspace import checkpoint_dataframe

MAX_BROADCAST_BYTES = 16 << 20
RANGES_PER_TASK = 4

TEXT = "make_valid_utf8(coalesce(text, ''))"
TEXT_BYTES = "cast(coalesce(text, '') AS binary)"

# Identifies documents even when ids are null or duplicated; only duplicate rows share a key.
DOCUMENT_KEY = (
    f"named_struct('id', bigint(doc_id), 'text_hash', xxhash64({TEXT_BYTES}))"
)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    is_stored: bool = False,
) -> DataFrame:
    """Left-join a lookup with unique keys: broadcast if measured as small, else split hot keys."""
    return lookup_join(rows, lookup, [key], spread_by, MAX_BROADCAST_BYTES, is_stored)


def nest_row(rows: DataFrame, **columns: str) -> DataFrame:
    """Nest the input in a ``row`` struct to avoid name collisions and add the named expressions."""
    aliased_exprs = (f"{expression} AS {name}" for name, expression in columns.items())
    return rows.selectExpr("struct(*) AS row", *aliased_exprs)


def unnest_row(rows: DataFrame, **columns: str) -> DataFrame:
    """Flatten the ``row`` struct, adding or replacing columns with the named expressions."""
    row = F.col("row")
    for name, expression in columns.items():
        row = row.withField(name, F.expr(expression))
    return rows.select(row.alias("row")).select("row.*")


def hash_sample(rows: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` rows in a random order determined only by distinct keys and seed."""
    random_expr = uniform(key, seed, "sample")
    oversample_fraction = (2 * size + 100) / max(rows.count(), 1)
    return (
        rows.filter(f"{random_expr} < {oversample_fraction}")
        .orderBy(F.expr(random_expr))
        .limit(size)
    )


def with_prefix_sum(
    rows: DataFrame, group_cols: Sequence[str], draw: str, value_expr: str, name: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_expr`` per group, ordered by the hash ``draw``.

    The hash's leading bits split each group into evenly sized ranges. Rows are sorted within a
    range and only range totals are carried forward, so no task has to hold a whole group. The
    input is scanned twice, and ``group_cols`` must not contain nulls.
    """
    range_bits = (RANGES_PER_TASK * num_shuffle_partitions(rows)).bit_length()
    with_range = rows.selectExpr(
        "*", f"shiftright({draw}, {64 - range_bits}) AS _range"
    )
    keys = [*group_cols, "_range"]
    group_window = (
        f"PARTITION BY {', '.join(group_cols)} ORDER BY _range ROWS UNBOUNDED PRECEDING"
    )
    range_window = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {draw} ROWS UNBOUNDED PRECEDING"
    )
    range_offsets = summarize(
        with_range, by=keys, _total=f"sum({value_expr})"
    ).selectExpr(*keys, f"sum(_total) OVER ({group_window}) - _total AS _carried")
    return with_range.join(range_offsets.hint("merge"), keys).selectExpr(
        *rows.columns,
        f"_carried + sum({value_expr}) OVER ({range_window}) - ({value_expr}) AS {name}",
    )


def filter_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``decisions``, deduplicated by ``document_key``."""
    keep_flags = summarize(
        decisions, by=["document_key"], kept="bool_or(kept)", n_rows="count(*)"
    )
    dropped_or_duplicated = checkpoint_dataframe(
        keep_flags.filter("NOT kept OR n_rows > 1").drop("n_rows")
    )
    keyed = nest_row(documents, document_key=DOCUMENT_KEY)
    joined = join_lookup(
        keyed,
        dropped_or_duplicated,
        "document_key",
        spread_by="document_key",
        is_stored=True,
    )
    filtered = joined.filter("kept IS NULL")
    if not dropped_or_duplicated.filter("kept").isEmpty():
        filtered = filtered.unionByName(
            joined.filter("kept").dropDuplicates(["document_key"])
        )
    return unnest_row(filtered)
