"""Deduplication, validation and fault injection for the feed of three-phase readings."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from phaseband.functions.draws import DEFAULT_SEED, uniform
from phaseband.functions.grid import (
    CLASS_PATTERNS,
    FEATURE_COLUMNS,
    MEASUREMENT_COLUMNS,
    SAG_THRESHOLD_VOLTS,
    VOLTAGE_COLUMNS,
    is_complete,
    neutral_current,
)
from phaseband.functions.literals import number
from phaseband.operators.copies import deduplicate

# Voltage range of a healthy phase (upper bound exclusive), and valid range of any measurement.
HEALTHY_VOLTS = (220, 250)
OBSERVATION_RANGE = (0, 300)

# Probabilities of classes 0 to 3 when injecting faults.
INJECTED_FAULT_PROBABILITIES = (0.7, 0.1, 0.1, 0.1)
LINE_TO_LINE = 2

# A reading's event time: the sensor timestamp, falling back to its first arrival time.
POINT_TIME = "coalesce(read_at, received_at)"


def with_neutral_current(feed: DataFrame) -> DataFrame:
    """Add ``neutral_current`` to a batch or streaming feed, completing the eight features."""
    return feed.selectExpr("*", f"{neutral_current()} AS neutral_current")


def deduplicate_readings(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``reading_id``. Duplicates are identical, so filtering first is safe."""
    return deduplicate(feed, "reading_id")


def distinct_readings(feed: DataFrame) -> DataFrame:
    """Return deduplicated readings with all eight features."""
    return with_neutral_current(deduplicate_readings(feed))


def invalid_reason_expr() -> str:
    """Build an expression for a reading's first validation error, or null if it is valid."""
    low, high = OBSERVATION_RANGE
    columns = ", ".join(MEASUREMENT_COLUMNS)
    return f"""CASE WHEN NOT {is_complete(MEASUREMENT_COLUMNS)} THEN 'missing'
                    WHEN least({columns}) < {low} OR greatest({columns}) > {high} THEN 'out_of_range'
                    WHEN read_at IS NULL THEN 'no_time' END"""


def healthy_readings(feed: DataFrame) -> DataFrame:
    """Return deduplicated, complete readings with all three voltages in the healthy range."""
    low, high = HEALTHY_VOLTS
    in_range = (f"{phase} >= {low} AND {phase} < {high}" for phase in VOLTAGE_COLUMNS)
    return distinct_readings(
        feed.filter(" AND ".join([*in_range, is_complete(MEASUREMENT_COLUMNS)]))
    )


def with_injected_faults(
    healthy_df: DataFrame,
    key: str = "reading_id",
    probabilities: Sequence[float] = INJECTED_FAULT_PROBABILITIES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample a ``fault_type`` for each reading and apply a voltage sag to the affected phases.

    Each affected phase gets a uniform random voltage below the sag threshold. The two phases of a
    line-to-line fault are shorted together, so they get the same voltage.
    """
    random_expr = uniform(key, seed, "fault class")
    class_expr = " + ".join(
        f"int({random_expr} >= {number(threshold)})"
        for threshold in accumulate(probabilities[:-1])
    )
    columns = {name: name for name in FEATURE_COLUMNS}
    for phase_idx, phase in enumerate(VOLTAGE_COLUMNS):
        faults = [
            str(fault)
            for fault, levels in enumerate(CLASS_PATTERNS)
            if levels[phase_idx] == "L"
        ]
        shared_factor = uniform(key, seed, "short circuit")
        phase_factor = uniform(key, seed, phase)
        sag_expr = f"{SAG_THRESHOLD_VOLTS} * if(fault_type = {LINE_TO_LINE}, {shared_factor}, {phase_factor})"
        columns[phase] = (
            f"if(fault_type IN ({', '.join(faults)}), {sag_expr}, {phase}) AS {phase}"
        )
    labelled_df = healthy_df.selectExpr(
        key, *FEATURE_COLUMNS, f"{class_expr} AS fault_type"
    )
    return labelled_df.selectExpr(key, *columns.values(), "fault_type")
