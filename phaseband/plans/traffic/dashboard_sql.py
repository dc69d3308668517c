"""DuckDB reference SQL for the queries in ``dashboard``, computed from the model tables."""

from phaseband.plans.traffic.features_sql import LABEL, MEASURES
from phaseband.plans.traffic.scoring_sql import model_inputs

FOREST_FEATURE_IMPORTANCES = f"""
WITH RECURSIVE nodes AS (
    SELECT tree_no, generate_subscripts(input_nos, 1) - 1 AS node, unnest(input_nos) AS input_no,
           unnest(thresholds) AS threshold, unnest(left_nos) AS left_no,
           unnest(right_nos) AS right_no
    FROM model_trees WHERE model_name = 'forest'),
walk AS (
    SELECT x, {LABEL} AS actual, tree_no, 0 AS node
    FROM {model_inputs("forest", "traffic", "row_id")}
    JOIN traffic ON id = row_id JOIN nodes ON node = 0
    UNION ALL
    SELECT x, actual, tree_no, if(x[input_no + 1] <= threshold, left_no, right_no)
    FROM walk JOIN nodes USING (tree_no, node) WHERE input_no >= 0),
errors AS (
    SELECT tree_no, node AS part, count(*) * var_pop(actual) AS error FROM walk GROUP BY ALL),
parts AS (
    SELECT tree_no, input_no, unnest([node, left_no, right_no]) AS part, unnest([1, -1, -1]) AS sign
    FROM nodes WHERE input_no >= 0),
shares AS (
    SELECT input_no AS feature_no, count(*) // 3 AS n_splits,
           sum(sign * error) / nullif(sum(sum(sign * error)) OVER (PARTITION BY tree_no), 0)
               AS share
    FROM parts LEFT JOIN errors USING (tree_no, part) GROUP BY tree_no, input_no),
features AS (
    SELECT (generate_subscripts(names, 1) - 1)::INT AS feature_no, unnest(names) AS feature
    FROM (SELECT {list(MEASURES)} || ['application_type_' || name FOR name IN categories] AS names
          FROM saved_models WHERE model_name = 'forest'))
SELECT feature_no, feature, coalesce(sum(n_splits), 0)::BIGINT AS n_splits,
       coalesce(sum(share) / (SELECT sum(share) FROM shares), 0) AS importance
FROM features LEFT JOIN shares USING (feature_no) GROUP BY feature_no, feature
"""
