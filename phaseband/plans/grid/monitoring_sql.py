"""DuckDB reference SQL for the exact queries in ``monitoring``."""

from phaseband.plans.common_sql import finite_or_null, utc
from phaseband.plans.grid.features_sql import FEATURE_LIST, READINGS

RULE_CLASS = """(CASE
    WHEN isnan(voltage_r) OR isnan(voltage_y) OR isnan(voltage_b) THEN 0
    WHEN voltage_r < 50 AND voltage_y > 210 AND voltage_b > 210 THEN 1
    WHEN voltage_r < 50 AND voltage_y < 50 AND voltage_b > 210 THEN 2
    WHEN voltage_r < 50 AND voltage_y < 50 AND voltage_b < 50 THEN 3 ELSE 0 END)"""

MESSAGES = """['✅ Normal Condition', '⚠️ Line-to-Ground (LG) Fault Detected!',
               '⚠️ Line-to-Line (LL) Fault Detected!', '⚠️ Three-Phase (LLLG) Fault Detected!']"""

RULE_CLASSIFIED_READINGS = f"(SELECT *, {RULE_CLASS} AS fault_type FROM {READINGS})"

_MEASURED_COLUMNS = (
    "voltage_r, voltage_y, voltage_b, current_r, current_y, current_b, frequency"
)

RULE_MESSAGES = f"""
SELECT reading_id, fault_type, {MESSAGES}[fault_type + 1] AS message FROM {RULE_CLASSIFIED_READINGS}
"""

FAULT_TOTALS = f"""
SELECT fault_type, {MESSAGES}[fault_type + 1] AS message, count(*) AS n_readings,
       avg(neutral_current) AS mean_neutral_current, {utc("max(read_at)")} AS last_seen
FROM {RULE_CLASSIFIED_READINGS} GROUP BY fault_type
"""

EPISODES = f"""
WITH marked AS (
    SELECT *, coalesce(fault_type <> lag(fault_type) OVER in_time
                       OR epoch_us(read_at) - epoch_us(lag(read_at) OVER in_time) > 60000000,
                       true) AS opens
    FROM {RULE_CLASSIFIED_READINGS} WHERE read_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY sensor_id ORDER BY read_at, reading_id)),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY sensor_id ORDER BY read_at, reading_id) AS run
    FROM marked)
SELECT first(reading_id ORDER BY read_at, reading_id) AS first_reading_id, sensor_id, fault_type,
       {utc("min(read_at)")} AS started_at, {utc("max(read_at)")} AS ended_at,
       count(*) AS n_readings, min(least(voltage_r, voltage_y, voltage_b)) AS min_voltage
FROM numbered WHERE fault_type <> 0 GROUP BY sensor_id, run, fault_type
"""

SENSOR_QUALITY = f"""
WITH judged AS (
    SELECT sensor_id, reading_id, [entry FOR entry IN [{_MEASURED_COLUMNS}] IF isfinite(entry)] AS entries,
           CASE WHEN len(entries) < 7 THEN 'missing'
                WHEN list_min(entries) < 0 OR list_max(entries) > 300 THEN 'out of range'
                WHEN read_at IS NULL THEN 'no time' ELSE 'sound' END AS verdict
    FROM grid_readings)
SELECT sensor_id, count(DISTINCT reading_id) AS n_readings, count(*) - n_readings AS n_copies,
       count(DISTINCT reading_id) FILTER (verdict = 'missing') AS n_missing,
       count(DISTINCT reading_id) FILTER (verdict = 'out of range') AS n_out_of_range,
       count(DISTINCT reading_id) FILTER (verdict = 'no time') AS n_no_time,
       count(DISTINCT reading_id) FILTER (verdict = 'sound') AS n_sound
FROM judged GROUP BY sensor_id
"""

RANGE_DRIFT = f"""
WITH fitted AS (
    SELECT feature, min(entry) AS fitted_min, max(entry) AS fitted_max
    FROM grid_labelled UNPIVOT (entry FOR feature IN ({_MEASURED_COLUMNS}))
    WHERE isfinite(entry) GROUP BY feature),
fed AS (
    SELECT {utc("received_at")}::DATE AS received_day, feature, {finite_or_null("entry")} AS entry
    FROM {READINGS} UNPIVOT INCLUDE NULLS (entry FOR feature IN ({_MEASURED_COLUMNS})))
SELECT received_day, feature, fitted_min, fitted_max, count(entry) AS n_values,
       count(*) FILTER (entry < fitted_min) AS n_below,
       count(*) FILTER (entry > fitted_max) AS n_above
FROM fed LEFT JOIN fitted USING (feature) GROUP BY ALL
"""

LATEST_POINTS = f"""
SELECT sensor_id, point_id, {utc("point_time")} AS point_time, fault_type, {FEATURE_LIST},
       max(epoch_us(point_time)) OVER () - epoch_us(point_time) AS age_micros
FROM grid_points AS stored
QUALIFY stored.point_time = max(stored.point_time) OVER (PARTITION BY sensor_id)
"""

TAG_AGREEMENT = f"""
SELECT sensor_id, {utc("point_time")}::DATE AS point_day, count(*) AS n_points,
       count(*) FILTER (fault_type = {RULE_CLASS}::VARCHAR) AS n_agree,
       count(*) FILTER (fault_type = '0' AND {RULE_CLASS} <> 0) AS n_missed,
       count(*) FILTER (fault_type IN ('1', '2', '3') AND {RULE_CLASS} = 0) AS n_false_alarms,
       (2 * n_agree - n_points)::DOUBLE AS total_reward
FROM grid_points GROUP BY sensor_id, point_day
"""
