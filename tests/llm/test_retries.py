"""Test that retries are idempotent when a task fails after doing its work, as on executor loss."""

from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from phaseband.llm import warc
from phaseband.llm.exact_dedup import drop_exact_duplicates
from phaseband.llm.suffix_dedup import remove_repeats
from tests.support import assert_rows


def fail_first_attempt(batch_fn):
    """Wrap a batch function so that partition 0's first attempt fails after yielding its output."""

    def wrapper(*args):
        yield from batch_fn(*args)
        task_context = TaskContext.get()
        if task_context.partitionId() == task_context.attemptNumber() == 0:
            raise ConnectionError("The executor is gone.")

    return wrapper


def inject_task_failure(df: DataFrame) -> DataFrame:
    return df.mapInArrow(fail_first_attempt(iter), df.schema)


def test_retried_warc_write_does_not_duplicate_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "_write_archive", fail_first_attempt(warc._write_archive))
    pages_df = spark.range(0, 30, 1, 3).selectExpr(
        "id AS page_id", "'' AS url", "string(id) AS html"
    )
    assert warc.write_warc(pages_df, str(tmp_path)) == 30
    assert len(list(tmp_path.iterdir())) == 3
    assert_rows(
        warc.read_warc(spark, str(tmp_path)).select("page_id"),
        pages_df.select("page_id"),
    )


@pytest.mark.parametrize(
    ("deduplicate", "column"),
    [
        (drop_exact_duplicates, "text"),
        (partial(remove_repeats, min_bytes=40), "string(kept)"),
    ],
    ids=["whole texts", "passages"],
)
def test_retried_read_does_not_create_false_duplicates(spark, deduplicate, column):
    distinct_df = spark.range(0, 30, 1, 3).selectExpr(
        "id AS doc_id", "sha2(string(id), 512) AS text"
    )
    deduped_df = deduplicate(inject_task_failure(distinct_df))
    assert_rows(deduped_df.selectExpr("doc_id", f"{column} AS text"), distinct_df)
