"""DuckDB reference SQL for the ``scoring`` queries, evaluated from the model tables."""

from phaseband.plans.common_sql import as_time, network_outputs, finite_or_null
from phaseband.plans.traffic.features_sql import LABEL, MEASURES


def model_inputs(model: str, table: str, key: str) -> str:
    """Build a subquery with each row's ``id`` and feature vector ``x`` for a deployed model."""
    scaled_features = ", ".join(
        f"coalesce(({finite_or_null(name)} - centers[{index}]) / spreads[{index}], 0)"
        for index, name in enumerate(MEASURES, start=1)
    )
    one_hot_features = (
        "[coalesce(application_type = known, false)::DOUBLE FOR known IN categories]"
    )
    return f"""(SELECT DISTINCT {key} AS id, list_concat([{scaled_features}], {one_hot_features}) AS x
                FROM {table} JOIN saved_models ON model_name = '{model}')"""


def leaf_values_sql(model: str, inputs: str) -> str:
    """Build a subquery with the ``leaf_value`` that each ``id`` reaches in each ``tree_no``."""
    return f"""(
        WITH RECURSIVE nodes AS (
            SELECT tree_no, generate_subscripts(input_nos, 1) - 1 AS node,
                   unnest(input_nos) AS input_no, unnest(thresholds) AS threshold,
                   unnest(left_nos) AS left_no, unnest(right_nos) AS right_no,
                   unnest(leaf_values) AS leaf_value
            FROM model_trees WHERE model_name = '{model}'),
        walk AS (
            SELECT id, x, tree_no, 0 AS node FROM {inputs} JOIN nodes ON node = 0
            UNION ALL
            SELECT id, x, tree_no, if(x[input_no + 1] <= threshold, left_no, right_no)
            FROM walk JOIN nodes USING (tree_no, node) WHERE input_no >= 0)
        SELECT id, tree_no, leaf_value FROM walk JOIN nodes USING (tree_no, node)
        WHERE input_no = -1)"""


def _prediction_sql(model: str, inputs: str) -> str:
    if model == "network":
        return (
            f"SELECT id, x[1] AS predicted FROM ({network_outputs(model, 3, inputs)})"
        )
    if model == "svm":
        return f"""
            SELECT id, intercept + sum(point_value * exp(-gamma * list_distance(x, coords) ** 2))
                       AS predicted
            FROM {inputs}, model_points JOIN saved_models USING (model_name)
            WHERE model_name = 'svm' GROUP BY id, intercept"""
    if model == "knn":
        return f"""
            SELECT id, list_avg(min_by(point_value, (list_distance(x, coords), point_no), 5))
                       AS predicted
            FROM {inputs} JOIN model_points ON model_name = 'knn' GROUP BY id"""
    return f"""
        SELECT id, intercept + tree_weight * sum(leaf_value) AS predicted
        FROM {leaf_values_sql(model, inputs)} JOIN saved_models ON model_name = '{model}'
        GROUP BY id, intercept, tree_weight"""


def predictions(table: str, key: str, *models: str) -> str:
    """Build a subquery with one ``predicted`` value per key and ``model_name``."""
    model_queries = (
        f"""SELECT id AS {key}, '{model}' AS model_name, predicted
            FROM ({_prediction_sql(model, model_inputs(model, table, key))})"""
        for model in models
    )
    return f"({' UNION ALL '.join(model_queries)})"


def scored_traffic(*models: str) -> str:
    """Build a subquery joining the traffic rows and their ``actual`` to each model's prediction."""
    return f"""(SELECT *, {LABEL} AS actual
                FROM traffic JOIN {predictions("traffic", "row_id", *models)} USING (row_id))"""


ALL_MODELS = ("svm", "gbt", "knn", "forest", "network")

REQUEST_PREDICTIONS = f"""
PIVOT {predictions("traffic_requests", "request_id", *ALL_MODELS)}
ON model_name IN {ALL_MODELS} USING first(predicted)
"""

TIMELINE = f"""
SELECT row_id, model_name, {as_time("time_of_day")} AS time_of_day,
       {finite_or_null("required_bandwidth")} AS required_bandwidth,
       {finite_or_null("allocated_bandwidth")} AS allocated_bandwidth, predicted
FROM {scored_traffic("svm", "gbt", "knn", "forest")}
"""

MINUTE_MEANS = f"""
SELECT left({as_time("time_of_day")}, 5) AS minute_of_day, count(*) AS n_rows,
       avg({finite_or_null("required_bandwidth")}) AS mean_required,
       avg({finite_or_null("allocated_bandwidth")}) AS mean_allocated, avg(predicted) AS mean_predicted
FROM {scored_traffic("gbt")} WHERE minute_of_day IS NOT NULL GROUP BY minute_of_day
"""

RESIDUALS = f"""
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS sample_index, actual, predicted,
       actual - predicted AS residual
FROM {scored_traffic("svm")}
"""

FIRST_PREDICTIONS = f"""
WITH first_rows AS (SELECT *, {LABEL} AS actual FROM traffic ORDER BY row_id LIMIT 10)
SELECT row_number() OVER (ORDER BY row_id) - 1 AS sample_index, row_id, actual, predicted,
       printf('Actual: %s, Predicted: %.2f', actual::VARCHAR, round(predicted, 2)) AS report
FROM first_rows JOIN {predictions("first_rows", "row_id", "network")} USING (row_id)
"""
