"""Shared expressions and helpers for traffic measurements."""

from pyspark.sql import DataFrame

from phaseband.functions.numbers import finite_or_zero
from phaseband.sources.schemas import APPLICATION, LABEL

# Label for training and evaluation. A missing or non-finite allocation is treated as zero.
ACTUAL = finite_or_zero(LABEL)

# Application grouping key for reports, with a placeholder for nulls.
REPORTED_APPLICATION = f"coalesce({APPLICATION}, '(none)')"


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop ``time_of_day`` and deduplicate. Retries are exact duplicates, combined map-side."""
    return requests.drop("time_of_day").distinct()
