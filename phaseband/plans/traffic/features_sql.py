"""DuckDB reference SQL for the queries in ``features``."""

from phaseband.plans.common_sql import finite_or_null

MEASURES = ("signal_strength", "latency", "required_bandwidth")
LABEL = f"coalesce({finite_or_null('allocated_bandwidth')}, 0)"


def encoder_stats_sql(table: str) -> str:
    """Build a one-row subquery of measure means, standard deviations and sorted ``categories``."""
    moments_sql = ", ".join(
        f"avg({finite_or_null(name)}) AS {name}_mean, stddev_pop({finite_or_null(name)}) AS {name}_deviation"
        for name in MEASURES
    )
    categories_sql = (
        "list_sort(list(DISTINCT application_type), 'ASC', 'NULLS LAST') AS categories"
    )
    return f"(SELECT {moments_sql}, {categories_sql} FROM {table})"


_INDICATORS = (
    "[(application_type IS NOT DISTINCT FROM known)::DOUBLE FOR known IN categories]"
)
_FILLED_Z_SCORES = ", ".join(
    f"coalesce(({finite_or_null(name)} - {name}_mean) / nullif({name}_deviation, 0), 0)"
    for name in MEASURES
)
_Z_SCORES = ", ".join(
    f"({finite_or_null(name)} - {name}_mean) / if({name}_deviation = 0, 1, {name}_deviation) AS {name}"
    for name in MEASURES
)

INPUT_VECTOR = f"list_concat([{_FILLED_Z_SCORES}], {_INDICATORS})"

FEATURE_TABLE = f"""
SELECT row_id, {INPUT_VECTOR} AS features, {LABEL} AS label FROM traffic, {encoder_stats_sql("traffic")}
"""

SCALED_REQUESTS = f"""
SELECT DISTINCT request_id, {_Z_SCORES} FROM traffic_requests, {encoder_stats_sql("traffic")}
"""

ENCODED_REQUESTS = f"""
SELECT request_id,
       if(list_sum(indicators) = 1, 'application_type_' || coalesce(application_type, 'nan'), NULL)
           AS indicator_name,
       indicators
FROM (SELECT DISTINCT request_id, application_type, {_INDICATORS} AS indicators
      FROM traffic_requests, {encoder_stats_sql("traffic")})
"""
