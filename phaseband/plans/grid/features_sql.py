"""DuckDB reference SQL for the exact queries in ``features``."""

from phaseband.plans.common_sql import finite_or_null

FEATURES = (
    "voltage_r",
    "voltage_y",
    "voltage_b",
    "current_r",
    "current_y",
    "current_b",
    "neutral_current",
    "frequency",
)
FEATURE_LIST = ", ".join(FEATURES)
OBSERVATION = f"[{finite_or_null('entry')} FOR entry IN [{FEATURE_LIST}]]"
IS_COMPLETE = f"(list_count({OBSERVATION}) = 8)"

READINGS = f"""(
    SELECT DISTINCT *, {finite_or_null("abs(current_r - current_y + current_b) / 3")} AS neutral_current
    FROM grid_readings)"""
USABLE_SAMPLES = (
    f"(SELECT * FROM grid_labelled WHERE fault_type BETWEEN 0 AND 3 AND {IS_COMPLETE})"
)


def _min_max_scaled(column: str, fit_table: str) -> str:
    low, high = (
        f"(SELECT {agg}({finite_or_null(column)}) FROM {fit_table})"
        for agg in ("min", "max")
    )
    return f"({finite_or_null(column)} - {low}) / if({high} = {low}, 1, {high} - {low})"


FEATURE_VECTORS = f"""
SELECT reading_id, neutral_current, {OBSERVATION} AS features, {IS_COMPLETE} AS is_complete
FROM {READINGS}
"""

SCALED_READINGS = f"""
SELECT reading_id, {", ".join(f"{_min_max_scaled(name, 'grid_labelled')} AS {name}" for name in FEATURES)}
FROM {READINGS}
"""

TRAINING_TABLE = f"""
WITH usable AS {USABLE_SAMPLES}
SELECT sample_id, [{", ".join(_min_max_scaled(name, "usable") for name in FEATURES)}] AS features,
       fault_type AS label, [(fault_type = class)::DOUBLE FOR class IN range(4)] AS target
FROM usable
"""
