"""DuckDB reference SQL for the queries in ``scoring``, running inference from the model tables."""

from phaseband.plans.common_sql import network_outputs, utc
from phaseband.plans.grid.features_sql import (
    FEATURE_LIST,
    IS_COMPLETE,
    OBSERVATION,
    READINGS,
    USABLE_SAMPLES,
)
from phaseband.plans.grid.monitoring_sql import RULE_CLASS


def classification_sql(table: str, key: str) -> str:
    """Return SQL that adds ``probabilities``, ``predicted``, ``rule_class`` and ``reward``."""
    inputs = f"""(
        SELECT {key} AS id,
               [([{FEATURE_LIST}][i] - centers[i]) / spreads[i] FOR i IN range(1, 9)] AS x
        FROM {table} JOIN saved_models ON model_name = 'fault_net' WHERE {IS_COMPLETE})"""
    return f"""(
        SELECT *, x AS probabilities, (list_position(x, list_max(x)) - 1)::INT AS predicted,
               {RULE_CLASS} AS rule_class,
               CASE predicted = rule_class WHEN true THEN 1e0 WHEN false THEN -1e0 END AS reward
        FROM {table} LEFT JOIN ({network_outputs("fault_net", 4, inputs)}) ON id = {key})"""


CLASSIFIED_READINGS = classification_sql(READINGS, "reading_id")
CLASSIFIED_POINTS = classification_sql("grid_points", "point_id")
_CLASSIFIED_SAMPLES = classification_sql(USABLE_SAMPLES, "sample_id")

CLASS_PROBABILITIES = (
    f"SELECT reading_id, probabilities, predicted FROM {CLASSIFIED_READINGS}"
)

CLASSIFIER_METRICS = f"""
SELECT count(*) AS n_samples, (SELECT count(*) FROM grid_labelled) - count(*) AS n_skipped,
       avg((predicted = fault_type)::INT) AS accuracy,
       avg(-ln(least(greatest(probabilities[fault_type + 1], 1e-7), 1 - 1e-7))) AS cross_entropy
FROM {_CLASSIFIED_SAMPLES}
"""

CONFUSION_MATRIX = f"""
WITH cells AS (
    SELECT label::INT AS label, guess::INT AS predicted, count(sample_id) AS n_samples
    FROM range(4) AS labels(label) CROSS JOIN range(4) AS guesses(guess)
    LEFT JOIN {_CLASSIFIED_SAMPLES} ON fault_type = label AND predicted = guess
    GROUP BY label, guess)
SELECT *, n_samples / nullif(sum(n_samples) OVER (PARTITION BY label), 0) AS share_of_label,
       n_samples / nullif(sum(n_samples) OVER (PARTITION BY predicted), 0) AS share_of_predicted
FROM cells
"""

POINT_REWARDS = (
    f"SELECT point_id, predicted, rule_class, reward FROM {CLASSIFIED_POINTS}"
)

LATEST_POINT_REWARD = f"""
SELECT point_id, sensor_id, {utc("point_time")} AS point_time, {OBSERVATION} AS observation,
       predicted, rule_class, reward
FROM {CLASSIFIED_POINTS} ORDER BY point_time DESC, point_id DESC LIMIT 1
"""

RUNNING_REWARDS = f"""
SELECT point_id, sensor_id, count(*) OVER so_far AS step_no, reward,
       sum(reward) OVER so_far AS total_reward
FROM {CLASSIFIED_POINTS} WHERE reward IS NOT NULL
WINDOW so_far AS (PARTITION BY sensor_id ORDER BY point_time)
"""

UNKNOWN_SAGS = f"""
SELECT sag_pattern, count(*) AS n_readings, count(DISTINCT sensor_id) AS n_sensors,
       count(*) FILTER (predicted <> 0) AS n_flagged
FROM (SELECT *, array_to_string([if(volts < 50, 'L', if(volts > 210, 'H', 'M'))
                                 FOR volts IN [voltage_r, voltage_y, voltage_b]], '') AS sag_pattern
      FROM {CLASSIFIED_READINGS})
WHERE predicted IS NOT NULL AND sag_pattern NOT IN ('HHH', 'LHH', 'LLH', 'LLL') GROUP BY sag_pattern
"""

THRESHOLD_REWARDS = f"""
WITH outcomes AS (
    SELECT class::INT AS fault_type, pct::INT AS threshold_pct, rule_class = class AS is_due,
           probabilities[class + 1] > pct / 100 AS is_flagged
    FROM range(4) AS classes(class), range(10, 101, 10) AS percents(pct), {CLASSIFIED_POINTS})
SELECT fault_type, threshold_pct, count(*) FILTER (is_flagged AND is_due) AS n_hits,
       count(*) FILTER (is_flagged AND NOT is_due) AS n_false_alarms,
       count(*) FILTER (is_due AND NOT is_flagged) AS n_missed,
       count(is_flagged) - 2e0 * (n_false_alarms + n_missed) AS total_reward,
       row_number() OVER (PARTITION BY fault_type ORDER BY total_reward DESC, threshold_pct) = 1
           AS is_best
FROM outcomes GROUP BY fault_type, threshold_pct
"""
