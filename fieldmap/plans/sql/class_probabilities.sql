-- Softmax probability of every label for every feature row under the small model.
WITH model AS (
  SELECT * FROM crop_models WHERE model_id = 'crop-small-v1'
),
feature_rows AS (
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
model_vals AS (
  SELECT v.* FROM vals v JOIN (SELECT unnest(features) AS feature FROM model) f USING (feature)
),
trees AS (
  SELECT DISTINCT ON (tree_id) t.* FROM model_trees t JOIN model m USING (model_id)
),
tree_splits AS (
  SELECT tree_id, unnest(range(len(splits))) AS level, unnest(splits) AS s FROM trees
),
passes AS (
  SELECT v.rid, sp.tree_id, sp.level,
         CASE WHEN v.value IS NULL OR isnan(v.value) THEN m.missing_passes
              ELSE CAST(v.value AS FLOAT) > sp.s.border END AS passed
  FROM tree_splits sp JOIN model_vals v ON v.feature = sp.s.feature CROSS JOIN model m
),
leaf AS (
  SELECT rid, tree_id, CAST(sum(CASE WHEN passed THEN 1 << level ELSE 0 END) AS INTEGER) AS leaf
  FROM passes GROUP BY rid, tree_id
),
leaf_values AS (
  SELECT l.rid, unnest(range(len(t.leaves[l.leaf + 1]))) AS pos, unnest(t.leaves[l.leaf + 1]) AS v
  FROM leaf l JOIN trees t USING (tree_id)
),
scores AS (
  SELECT rid, pos, any_value(m.scale) * sum(v) + any_value(m.bias)[pos + 1] AS score,
         any_value(m.labels)[pos + 1] AS label
  FROM leaf_values CROSS JOIN model m GROUP BY rid, pos
),
classes AS (
  SELECT rid, CAST(arg_max(label, (score, -pos)) AS INTEGER) AS class FROM scores GROUP BY rid
),
shifted AS (
  SELECT rid, label, exp(score - max(score) OVER (PARTITION BY rid)) AS e FROM scores
)
SELECT r.field_id, CAST(label AS INTEGER) AS label, e / sum(e) OVER (PARTITION BY rid) AS probability
FROM shifted JOIN feature_rows r USING (rid)
