"""DuckDB reference SQL for the exact queries in ``neighbours``, using brute-force search."""

from phaseband.plans.traffic.features_sql import INPUT_VECTOR, LABEL, encoder_stats_sql


def _knn_sql(query_table: str, key_col: str, history_table: str, k: int) -> str:
    return f"""(
        SELECT id, row_id, label, list_distance(asked.x, known.x) AS distance,
               row_number() OVER (PARTITION BY id ORDER BY round(distance, 9), row_id) AS place
        FROM (SELECT DISTINCT {key_col} AS id, {INPUT_VECTOR} AS x
              FROM {query_table}, {encoder_stats_sql(history_table)}) AS asked,
             (SELECT row_id, {LABEL} AS label, {INPUT_VECTOR} AS x
              FROM {history_table}, {encoder_stats_sql(history_table)}) AS known
        QUALIFY place <= {k})"""


_REQUEST_NEIGHBOURS = _knn_sql("traffic_requests", "request_id", "traffic", 5)
_FOLD_NEIGHBOURS = " UNION ALL ".join(
    _knn_sql(
        f"(FROM folded WHERE fold = {fold})",
        "row_id",
        f"(FROM folded WHERE fold <> {fold})",
        9,
    )
    for fold in (1, 2, 3)
)

NEAREST_MEASUREMENTS = f"""
SELECT id AS request_id, place::INT AS neighbour_rank, row_id, distance FROM {_REQUEST_NEIGHBOURS}
"""

NEIGHBOUR_MEANS = f"SELECT id AS request_id, avg(label) AS predicted FROM {_REQUEST_NEIGHBOURS} GROUP BY id"

ERRORS_BY_NEIGHBOUR_COUNT = f"""
WITH folded AS (SELECT *, {LABEL} AS actual, ntile(3) OVER (ORDER BY row_id) AS fold FROM traffic),
predicted AS (
    SELECT id, k, avg(label) AS predicted
    FROM ({_FOLD_NEIGHBOURS}) JOIN range(1, 10, 2) AS counts(k) ON place <= k GROUP BY id, k),
errors AS (
    SELECT k, fold, avg(abs(actual - predicted)) AS mae
    FROM predicted JOIN folded ON id = row_id GROUP BY k, fold)
SELECT k::INT AS k, list(mae ORDER BY fold) AS fold_maes, avg(mae) AS mean_mae,
       row_number() OVER (ORDER BY mean_mae, k) = 1 AS is_best
FROM errors GROUP BY k
"""
