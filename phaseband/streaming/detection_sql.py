"""DuckDB reference SQL for scoring the feed with the deployed classifier."""

from phaseband.plans.common_sql import utc
from phaseband.plans.grid.monitoring_sql import MESSAGES
from phaseband.plans.grid.scoring_sql import CLASSIFIED_READINGS

STORED_READINGS = f"""
SELECT reading_id, sensor_id, {utc("coalesce(read_at, received_at)")} AS point_time,
       predicted::VARCHAR AS fault_type, {MESSAGES}[predicted + 1] AS message
FROM {CLASSIFIED_READINGS} WHERE predicted IS NOT NULL
"""
