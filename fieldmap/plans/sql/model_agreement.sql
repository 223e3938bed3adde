-- Large against small model classes over rows complete in both profiles.
WITH feature_rows AS (
  SELECT row_number() OVER () AS rid, * FROM field_features
),
predictors AS (
  -- A null and a NaN are both missing values; NaN keeps the row through UNPIVOT.
  SELECT rid, coalesce(COLUMNS(* EXCLUDE (rid, field_id, n_obs, extracted_at)), CAST('NaN' AS DOUBLE))
  FROM feature_rows
),
vals AS (
  UNPIVOT predictors ON COLUMNS(* EXCLUDE (rid)) INTO NAME feature VALUE value
),
model_large AS (
  SELECT * FROM crop_models WHERE model_id = 'crop-large-v1'
),
model_vals_large AS (
  SELECT v.* FROM vals v JOIN (SELECT unnest(features) AS feature FROM model_large) f USING (feature)
),
trees_large AS (
  SELECT DISTINCT ON (tree_id) t.* FROM model_trees t JOIN model_large m USING (model_id)
),
tree_splits_large AS (
  SELECT tree_id, unnest(range(len(splits))) AS level, unnest(splits) AS s FROM trees_large
),
passes_large AS (
  SELECT v.rid, sp.tree_id, sp.level,
         CASE WHEN v.value IS NULL OR isnan(v.value) THEN m.missing_passes
              ELSE CAST(v.value AS FLOAT) > sp.s.border END AS passed
  FROM tree_splits_large sp JOIN model_vals_large v ON v.feature = sp.s.feature CROSS JOIN model_large m
),
leaf_large AS (
  SELECT rid, tree_id, CAST(sum(CASE WHEN passed THEN 1 << level ELSE 0 END) AS INTEGER) AS leaf_large
  FROM passes_large GROUP BY rid, tree_id
),
leaf_values_large AS (
  SELECT l.rid, unnest(range(len(t.leaves[l.leaf_large + 1]))) AS pos, unnest(t.leaves[l.leaf_large + 1]) AS v
  FROM leaf_large l JOIN trees_large t USING (tree_id)
),
scores_large AS (
  SELECT rid, pos, any_value(m.scale) * sum(v) + any_value(m.bias)[pos + 1] AS score,
         any_value(m.labels)[pos + 1] AS label
  FROM leaf_values_large CROSS JOIN model_large m GROUP BY rid, pos
),
classes_large AS (
  SELECT rid, CAST(arg_max(label, (score, -pos)) AS INTEGER) AS class FROM scores_large GROUP BY rid
),
model_small AS (
  SELECT * FROM crop_models WHERE model_id = 'crop-small-v1'
),
model_vals_small AS (
  SELECT v.* FROM vals v JOIN (SELECT unnest(features) AS feature FROM model_small) f USING (feature)
),
trees_small AS (
  SELECT DISTINCT ON (tree_id) t.* FROM model_trees t JOIN model_small m USING (model_id)
),
tree_splits_small AS (
  SELECT tree_id, unnest(range(len(splits))) AS level, unnest(splits) AS s FROM trees_small
),
passes_small AS (
  SELECT v.rid, sp.tree_id, sp.level,
         CASE WHEN v.value IS NULL OR isnan(v.value) THEN m.missing_passes
              ELSE CAST(v.value AS FLOAT) > sp.s.border END AS passed
  FROM tree_splits_small sp JOIN model_vals_small v ON v.feature = sp.s.feature CROSS JOIN model_small m
),
leaf_small AS (
  SELECT rid, tree_id, CAST(sum(CASE WHEN passed THEN 1 << level ELSE 0 END) AS INTEGER) AS leaf_small
  FROM passes_small GROUP BY rid, tree_id
),
leaf_values_small AS (
  SELECT l.rid, unnest(range(len(t.leaves[l.leaf_small + 1]))) AS pos, unnest(t.leaves[l.leaf_small + 1]) AS v
  FROM leaf_small l JOIN trees_small t USING (tree_id)
),
scores_small AS (
  SELECT rid, pos, any_value(m.scale) * sum(v) + any_value(m.bias)[pos + 1] AS score,
         any_value(m.labels)[pos + 1] AS label
  FROM leaf_values_small CROSS JOIN model_small m GROUP BY rid, pos
),
classes_small AS (
  SELECT rid, CAST(arg_max(label, (score, -pos)) AS INTEGER) AS class FROM scores_small GROUP BY rid
),
incomplete AS (
  SELECT DISTINCT rid FROM model_vals_large WHERE value IS NULL OR isnan(value)
  UNION
  SELECT DISTINCT rid FROM model_vals_small WHERE value IS NULL OR isnan(value)
)
SELECT l.class AS class_large, s.class AS class_small, count(*) AS n_rows, l.class = s.class AS agree
FROM classes_large l JOIN classes_small s USING (rid)
WHERE rid NOT IN (SELECT rid FROM incomplete)
GROUP BY l.class, s.class
