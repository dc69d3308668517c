"""DuckDB reference SQL for the streaming tables in ``monitors``, computed over the whole feed."""

from phaseband.plans.common_sql import utc
from phaseband.plans.grid.monitoring_sql import RULE_CLASSIFIED_READINGS
from phaseband.plans.grid.scoring_sql import CLASSIFIED_READINGS

LATEST_REWARDS = f"""
SELECT sensor_id, reading_id, {utc("read_at")} AS read_at, predicted, rule_class, reward
FROM {CLASSIFIED_READINGS} WHERE read_at IS NOT NULL AND predicted IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY read_at DESC, reading_id DESC) = 1
"""

HOURLY_REWARDS = f"""
SELECT date_trunc('hour', {utc("received_at")}) AS hour_start, rule_class, count(*) AS n_readings,
       sum(reward) AS total_reward
FROM {CLASSIFIED_READINGS} WHERE predicted IS NOT NULL GROUP BY ALL
"""

WINDOW_COUNTS = f"""
SELECT window_start,
       count(*) FILTER (fault_type = 0) AS n_normal,
       count(*) FILTER (fault_type = 1) AS n_line_ground,
       count(*) FILTER (fault_type = 2) AS n_line_line,
       count(*) FILTER (fault_type = 3) AS n_three_phase,
       1 - n_normal / count(*) AS fault_share
FROM (SELECT fault_type,
             time_bucket(INTERVAL 5 MINUTES, {utc("read_at")}) - to_minutes(unnest([0, 5]))
                 AS window_start
      FROM {RULE_CLASSIFIED_READINGS} WHERE read_at IS NOT NULL)
GROUP BY window_start
"""

INCIDENTS = f"""
WITH marked AS (
    SELECT *, epoch_us(read_at)
              - epoch_us(lag(read_at) OVER (PARTITION BY sensor_id ORDER BY read_at)) AS gap
    FROM {RULE_CLASSIFIED_READINGS} WHERE read_at IS NOT NULL AND fault_type <> 0),
numbered AS (
    SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY sensor_id ORDER BY read_at) AS run
    FROM marked)
SELECT sensor_id, {utc("min(read_at)")} AS started_at, {utc("max(read_at)")} AS ended_at,
       count(*) AS n_alerts, max(fault_type) AS worst_fault
FROM numbered GROUP BY sensor_id, run
"""
