-- Per-class precision, recall and F1 of every model from its confusion matrix.
WITH scored_models AS (
  SELECT model_id FROM crop_models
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
  SELECT f.model_id, v.* FROM vals v
  JOIN (SELECT model_id, unnest(features) AS feature FROM crop_models WHERE model_id IN (SELECT model_id FROM scored_models)) f
  USING (feature)
),
trees AS (
  SELECT DISTINCT ON (model_id, tree_id) * FROM model_trees WHERE model_id IN (SELECT model_id FROM scored_models)
),
tree_splits AS (
  SELECT model_id, tree_id, unnest(range(len(splits))) AS level, unnest(splits) AS s FROM trees
),
passes AS (
  SELECT v.model_id, v.rid, sp.tree_id, sp.level,
         CASE WHEN v.value IS NULL OR isnan(v.value) THEN m.missing_passes
              ELSE CAST(v.value AS FLOAT) > sp.s.border END AS passed
  FROM tree_splits sp
  JOIN model_vals v ON v.model_id = sp.model_id AND v.feature = sp.s.feature
  JOIN crop_models m ON m.model_id = sp.model_id
),
leaf AS (
  SELECT model_id, rid, tree_id, CAST(sum(CASE WHEN passed THEN 1 << level ELSE 0 END) AS INTEGER) AS leaf
  FROM passes GROUP BY model_id, rid, tree_id
),
leaf_values AS (
  SELECT l.model_id, l.rid, unnest(range(len(t.leaves[l.leaf + 1]))) AS pos, unnest(t.leaves[l.leaf + 1]) AS v
  FROM leaf l JOIN trees t USING (model_id, tree_id)
),
scores AS (
  SELECT lv.model_id, lv.rid, lv.pos, any_value(m.scale) * sum(lv.v) + any_value(m.bias)[lv.pos + 1] AS score,
         any_value(m.labels)[lv.pos + 1] AS label
  FROM leaf_values lv JOIN crop_models m USING (model_id) GROUP BY lv.model_id, lv.rid, lv.pos
),
classes AS (
  SELECT model_id, rid, CAST(arg_max(label, (score, -pos)) AS INTEGER) AS class FROM scores GROUP BY model_id, rid
),
incomplete AS (
  SELECT DISTINCT model_id, rid FROM model_vals WHERE value IS NULL OR isnan(value)
),
outcomes AS (
  -- An incomplete row has no class (-1); a field's current crop comes from its latest extraction.
  SELECT c.model_id, r.field_id, r.extracted_at, CASE WHEN i.rid IS NULL THEN c.class ELSE -1 END AS outcome
  FROM classes c JOIN feature_rows r USING (rid)
  LEFT JOIN incomplete i ON i.model_id = c.model_id AND i.rid = c.rid
  QUALIFY r.extracted_at = max(r.extracted_at) OVER (PARTITION BY c.model_id, r.field_id)
),
determined AS (
  -- Latest rows that disagree leave the crop open; such fields are left out.
  SELECT model_id, field_id, max(outcome) AS class FROM outcomes
  GROUP BY model_id, field_id HAVING min(outcome) = max(outcome) AND max(outcome) <> -1
),
dictionary(class_id, name) AS (
  VALUES (1, 'winter wheat'), (2, 'spring oats'), (3, 'spring barley'), (4, 'spring rye'),
         (5, 'corn'), (6, 'soybean'), (7, 'sunflower'), (8, 'sugar beet'), (9, 'rapeseed'),
         (10, 'sorghum'), (11, 'potato'), (12, 'cotton'), (13, 'spring wheat'),
         (14, 'winter oats'), (15, 'winter barley'), (16, 'winter rye')
),
named AS (
  SELECT l.*, d.class_id AS name_class
  FROM crop_labels l
  LEFT JOIN dictionary d
    ON d.name = trim(regexp_replace(lower(l.crop_name), '[\s\x{00A0}\x{2007}\x{202F}]+', ' ', 'g'))
  WHERE l.crop_class BETWEEN 1 AND 16
),
clean AS (
  SELECT field_id, season,
         CAST(arg_max(crop_class, (labelled_at, -crop_class)) AS INTEGER) AS crop_class,
         count(DISTINCT crop_class) > 1 AS conflict
  FROM named GROUP BY field_id, season
)
,
pairs AS (
  SELECT d.model_id, c.crop_class AS true_class, d.class AS predicted_class
  FROM determined d JOIN clean c ON c.field_id = d.field_id AND c.season = 2024 AND NOT c.conflict
),
confusion AS (
  SELECT model_id, true_class, predicted_class, count(*) AS n_fields FROM pairs GROUP BY ALL
),
per_class AS (
  SELECT model_id, class, sum(tp) AS tp, sum(t) AS n_true, sum(p) AS n_predicted FROM (
    SELECT model_id, true_class AS class, CASE WHEN true_class = predicted_class THEN n_fields ELSE 0 END AS tp,
           n_fields AS t, 0 AS p FROM confusion
    UNION ALL
    SELECT model_id, predicted_class, 0, 0, n_fields FROM confusion
  ) GROUP BY model_id, class
),
ratios AS (
  SELECT *, CASE WHEN n_predicted > 0 THEN tp / n_predicted END AS precision,
            CASE WHEN n_true > 0 THEN tp / n_true END AS recall
  FROM per_class
)
SELECT model_id, CAST(class AS INTEGER) AS class, CAST(tp AS BIGINT) AS tp, CAST(n_true AS BIGINT) AS n_true,
       CAST(n_predicted AS BIGINT) AS n_predicted, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM ratios
