"""DuckDB reference SQL for the streaming jobs in ``traffic``, computed over the whole input."""

from phaseband.plans.common_sql import as_bandwidth, as_number, as_time, finite_or_null
from phaseband.plans.traffic.features_sql import MEASURES
from phaseband.plans.traffic.scoring_sql import predictions

CLEANED_TRAFFIC = f"""
SELECT row_id, {as_time("time_of_day")} AS time_of_day, application_type,
       {as_number("signal_strength")} AS signal_strength, {as_number("latency")} AS latency,
       {as_bandwidth("required_bandwidth")} AS required_bandwidth,
       {as_bandwidth("allocated_bandwidth")} AS allocated_bandwidth
FROM traffic_text
"""

ANSWERED_REQUESTS = f"""
SELECT DISTINCT request_id, {finite_or_null("required_bandwidth")} AS required_bandwidth, predicted
FROM traffic_requests
JOIN {predictions("traffic_requests", "request_id", "network")} USING (request_id)
"""

MEASURE_STATISTICS = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(entry) AS n_values, count(*) - count(entry) AS n_missing,
           avg(entry) AS mean_value, stddev_pop(entry) AS deviation,
           min(entry) AS min_value, max(entry) AS max_value
    FROM (SELECT {finite_or_null(name)} AS entry FROM traffic)
    """ for name in MEASURES)
