"""DuckDB reference SQL for the queries in ``cleaning``."""

from phaseband.plans.common_sql import as_bandwidth, as_number, as_rate, as_time

REQUIRED_MBPS = f"""
SELECT row_id, {as_rate("required_bandwidth")} AS mbps,
       CASE WHEN required_bandwidth IS NULL THEN 'missing'
            WHEN mbps IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM traffic_text
"""

PADDED_TIMES = f"""
SELECT row_id, padded AS time_of_day,
       CASE WHEN cell IS NULL THEN 'missing'
            WHEN padded IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM (SELECT row_id, time_of_day AS cell, {as_time("time_of_day")} AS padded FROM traffic_text)
"""

CELLS_AS_NUMBERS = f"""
SELECT row_id, {as_number("COLUMNS(* EXCLUDE (row_id))")} FROM traffic_text
"""

FEATURES_AND_LABEL = f"""
SELECT row_id, [coalesce(cell, 0) FOR cell IN cells[1:5]] AS features,
       coalesce(cells[6], 0) AS label, (6 - list_count(cells))::INT AS n_filled
FROM (SELECT row_id, [{as_number("signal_strength")}, {as_number("latency")},
                      {as_bandwidth("required_bandwidth")}, {as_number("cell_load")},
                      {as_number("remark")}, {as_bandwidth("allocated_bandwidth")}] AS cells
      FROM traffic_text)
"""

CELL_QUALITY = f"""
SELECT column_name,
       count(*) FILTER (cell IS NULL OR regexp_full_match(cell, ' *')) AS n_blank,
       count({as_number("cell")}) AS n_numbers,
       count({as_rate("cell")}) AS n_rates,
       count(*) - n_blank - n_numbers - n_rates AS n_other,
       1 - n_numbers / count(*) AS zero_filled_share
FROM traffic_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
GROUP BY column_name
"""
