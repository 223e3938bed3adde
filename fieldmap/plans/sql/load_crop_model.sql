-- Shape of every stored model and whether its trees are complete and consistent.
WITH trees AS (
  SELECT DISTINCT ON (model_id, tree_id) * FROM model_trees
),
per_model AS (
  SELECT m.model_id, count(t.tree_id) AS n_trees, max(len(t.splits)) AS depth,
         min(t.tree_id) AS lo, max(t.tree_id) AS hi,
         bool_and(len(t.leaves) = (1 << len(t.splits))
                  AND len(list_filter(t.leaves, lambda l: len(l) <> len(m.labels))) = 0) AS leaves_ok,
         bool_and(len(list_filter(t.splits, lambda s: NOT list_contains(m.features, s.feature)
                                                      OR s.nan_true <> m.missing_passes)) = 0) AS splits_ok
  FROM crop_models m LEFT JOIN trees t USING (model_id)
  GROUP BY m.model_id
)
SELECT m.model_id, CAST(p.n_trees AS INTEGER) AS n_trees, CAST(p.depth AS INTEGER) AS depth,
       CAST(len(m.features) AS INTEGER) AS n_features, CAST(len(m.labels) AS INTEGER) AS n_labels,
       p.n_trees = m.tree_count
         AND (p.n_trees = 0 OR (p.lo = 0 AND p.hi = p.n_trees - 1))
         AND coalesce(p.leaves_ok, true) AND coalesce(p.splits_ok, true)
         AND len(m.bias) = len(m.labels) AS valid
FROM crop_models m JOIN per_model p USING (model_id)
