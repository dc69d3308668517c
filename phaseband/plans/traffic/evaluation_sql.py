"""DuckDB reference SQL for the exact queries in ``evaluation``."""

from phaseband.plans.traffic.features_sql import LABEL
from phaseband.plans.traffic.scoring_sql import (
    ALL_MODELS,
    leaf_values_sql,
    model_inputs,
    predictions,
    scored_traffic,
)

_SCORED = f"{scored_traffic(*ALL_MODELS)} JOIN saved_models USING (model_name)"

_METRICS = """
count(*) AS n_rows, avg((actual - predicted) ** 2) AS mse, avg(abs(actual - predicted)) AS mae,
if(min(actual) = max(actual), (mse = 0)::DOUBLE, 1 - mse / var_pop(actual)) AS r2
"""

MODEL_METRICS = f"""
SELECT model_name, {_METRICS}, row_number() OVER (ORDER BY mse, model_order) = 1 AS is_best,
       printf('MSE: %.2f, MAE: %.2f, R²: %.2f', round(mse, 2), round(mae, 2), round(r2, 2))
           AS report
FROM {_SCORED} GROUP BY model_name, model_order
"""

BEST_MODEL_PREDICTIONS = f"""
SELECT request_id, model_name, mse AS model_mse, predicted
FROM {predictions("traffic_requests", "request_id", *ALL_MODELS)}
JOIN ({MODEL_METRICS}) USING (model_name) WHERE is_best
"""

APPLICATION_METRICS = f"""
SELECT application AS application_type, model_name, {_METRICS},
       row_number() OVER (PARTITION BY application ORDER BY mse, model_order) = 1 AS is_best
FROM (SELECT *, coalesce(application_type, '(none)') AS application FROM {_SCORED})
GROUP BY application, model_name, model_order
"""

LARGEST_ERRORS = f"""
SELECT application AS application_type,
       row_number() OVER (PARTITION BY application ORDER BY round(abs_error, 9) DESC, row_id)::INT
           AS error_rank,
       row_id, actual, predicted, abs_error
FROM (SELECT *, coalesce(application_type, '(none)') AS application,
             abs(actual - predicted) AS abs_error
      FROM {scored_traffic("forest")})
QUALIFY error_rank <= 10
"""

STAGE_ERRORS = f"""
WITH stages AS (
    SELECT count(*) OVER so_far AS n_trees,
           {LABEL} - intercept - tree_weight * sum(leaf_value) OVER so_far AS miss
    FROM {leaf_values_sql("gbt", model_inputs("gbt", "traffic", "row_id"))}
    JOIN traffic ON id = row_id JOIN saved_models ON model_name = 'gbt'
    WINDOW so_far AS (PARTITION BY id ORDER BY tree_no))
SELECT n_trees::INT AS n_trees, avg(miss * miss) AS mse, avg(abs(miss)) AS mae,
       row_number() OVER (ORDER BY mse, n_trees) = 1 AS is_best
FROM stages GROUP BY n_trees
"""
