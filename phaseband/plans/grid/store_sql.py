"""DuckDB reference SQL for the exact queries in ``store``."""

from phaseband.plans.common_sql import utc
from phaseband.plans.grid.features_sql import (
    FEATURE_LIST,
    FEATURES,
    IS_COMPLETE,
    OBSERVATION,
)
from phaseband.plans.grid.monitoring_sql import RULE_CLASSIFIED_READINGS
from phaseband.plans.grid.scoring_sql import CLASSIFIED_POINTS


def _field(feature: str) -> str:
    """Return SQL that extracts a feature's JSON field, or null if it is not a JSON number.

    JSON field names capitalize the phase letter, e.g. ``voltage_R``.
    """
    field_name = feature[:-1] + feature[-1].upper() if feature[-2] == "_" else feature
    json_path = f"'$[0].fields.{field_name}'"
    return f"""CASE WHEN json_type(parsed, {json_path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN try_cast(parsed ->> {json_path} AS DOUBLE) END AS {feature}"""


VALID_WRITES = f"""
SELECT * FROM (
    SELECT write_id, sensor_id, {utc("point_time")} AS point_time,
           parsed ->> '$[0].tags.fault_type' AS fault_type, {", ".join(map(_field, FEATURES))}
    FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS parsed FROM point_writes)
    WHERE json_array_length(parsed) = 1 AND (parsed ->> '$[0].measurement') = 'grid_data'
      AND json_type(parsed, '$[0].tags.fault_type') = 'VARCHAR')
WHERE fault_type IN ('0', '1', '2', '3') AND {IS_COMPLETE}
"""

LATEST_WRITES = f"""
SELECT sensor_id, point_time, write_id, fault_type, {FEATURE_LIST} FROM ({VALID_WRITES})
QUALIFY write_id = max(write_id) OVER (PARTITION BY sensor_id, point_time)
"""

MERGED_STORE = f"""
WITH written AS ({LATEST_WRITES}),
stored AS (SELECT * REPLACE ({utc("point_time")} AS point_time) FROM grid_points)
SELECT sensor_id, point_time, if(point_id IS NULL, 'inserted', 'updated') AS outcome, write_id,
       fault_type, {FEATURE_LIST}
FROM written
LEFT JOIN (SELECT sensor_id, point_time, point_id FROM stored) USING (sensor_id, point_time)
UNION ALL
SELECT sensor_id, point_time, 'kept', NULL, fault_type, {FEATURE_LIST}
FROM stored ANTI JOIN written USING (sensor_id, point_time)
"""

STORED_OBSERVATIONS = f"""
SELECT point_id, sensor_id, {utc("point_time")} AS point_time, fault_type,
       {OBSERVATION} AS observation
FROM grid_points
"""

POINTS_BY_DAY_AND_TAG = f"""
SELECT moment::DATE AS point_day, coalesce(tag, '(none)') AS fault_type, count(*) AS n_points,
       min(moment) AS first_time, max(moment) AS last_time
FROM (SELECT {utc("point_time")} AS moment, fault_type AS tag FROM grid_points
      UNION ALL
      SELECT {utc("coalesce(read_at, received_at)")}, fault_type::VARCHAR FROM {RULE_CLASSIFIED_READINGS})
GROUP BY ALL
"""

NEW_TAGS = f"""
SELECT point_id, fault_type AS old_tag, coalesce(predicted::VARCHAR, fault_type) AS new_tag,
       old_tag IS DISTINCT FROM new_tag AS changed
FROM {CLASSIFIED_POINTS}
"""
