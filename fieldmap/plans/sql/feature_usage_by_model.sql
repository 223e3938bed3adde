-- How often each model input is tested in the model's trees.
WITH trees AS (SELECT DISTINCT ON (model_id, tree_id) * FROM model_trees),
tree_splits AS (
  SELECT model_id, tree_id, unnest(splits).feature AS feature FROM trees
),
inputs AS (
  SELECT model_id, unnest(features) AS feature FROM crop_models
)
SELECT i.model_id, i.feature,
       CAST(count(s.tree_id) AS INTEGER) AS n_splits,
       CAST(count(DISTINCT s.tree_id) AS INTEGER) AS n_trees,
       count(s.tree_id) > 0 AS used
FROM inputs i LEFT JOIN tree_splits s ON s.model_id = i.model_id AND s.feature = i.feature
GROUP BY i.model_id, i.feature
