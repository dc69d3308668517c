"""Synthetic edge-case corpora and reference implementations shared by the operator tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import make_arrow_table

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    *(
        "row",
        "draw",
        "salt",
        "node",
        "size",
        "digest",
        "score",
        "kept",
        "document_key",
        "weight",
    ),
    *(
        "n_slices",
        "label",
        "bucket",
        "pool",
        "cut",
        "target",
        "toxic",
        "_range",
        "a.b c",
    ),
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds share no long passage."""
    rng = random.Random(seed)
    syllables = "an be ci do er fü ga he ï jo ka lu mé no or pa qu ri st th".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_documents(long_words: int = 3_000) -> list[tuple]:
    """Return (id, text, source) rows with nulls, blanks, duplicate texts and rows, and a long text."""
    duplicate_text = generate_text(1, 300)
    shared_passage = generate_text(2, 70)
    return [
        *((n, generate_text(100 + n, 20 + 9 * n), "abc"[n % 3]) for n in range(30)),
        *((doc_id, duplicate_text, "a") for doc_id in (40, 41, 42)),
        (43, duplicate_text.upper(), None),
        (44, duplicate_text + " end", None),
        (45, f"{generate_text(3, 50)} {shared_passage}\n{generate_text(4, 50)}", "é"),
        (46, f"😀 {shared_passage} {generate_text(5, 80)}", "B"),
        *[(47, generate_text(6, 90), "b")] * 2,
        (47, generate_text(7, 60), "b"),
        (50, None, "a"),
        (51, "", "blank"),
        (52, " \t\r\n\x0b\x0c", "blank"),
        (53, "One", "c"),
        (54, "two words <|endoftext|>", "c"),
        (None, generate_text(8, 40), "c"),
        (None, generate_text(9, 45), None),
        (-(2**62), generate_text(10, long_words), "long"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        f"'extra' AS `{name}`" for name in CLASHING_NAMES if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns)


def make_partitioned_df(spark, table: pa.Table, n_partitions: int = 3) -> DataFrame:
    """Convert the table to a repartitioned DataFrame with extra columns to test name collisions."""
    return with_clashing_columns(spark.createDataFrame(table).repartition(n_partitions))


def documents(spark, rows: Iterable[tuple], n_partitions: int = 3) -> DataFrame:
    return make_partitioned_df(
        spark,
        make_arrow_table(rows, "doc_id bigint, text string, source string"),
        n_partitions,
    )


def read_test_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def get_component_min_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the smallest non-null id in each node's connected component. Nodes index into `ids`."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
