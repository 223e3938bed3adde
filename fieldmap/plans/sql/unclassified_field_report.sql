-- Parcel rows whose field has no feature row, or only rows missing a small-profile value.
WITH small(feature) AS (
  SELECT unnest([
    'sum_t_4', 'sum_t_5', 'sum_t_6', 'sum_t_7', 'sum_t_8', 'sum_t_9',
    'sum_t_10', 'sum_prec_4', 'sum_prec_6', 'sum_prec_10', 'median_t_4', 'median_t_6',
    'median_t_9', 'median_t_10', 'ndre_S', 'median_red_fitted_8', 'median_nir_fitted_5', 'median_nir_fitted_8',
    'median_swir1_fitted_6', 'median_swir1_fitted_7', 'median_swir1_fitted_8', 'median_green_fitted_7', 'median_green_fitted_8', 'median_swir2_fitted_5'
  ])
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
incomplete AS (
  SELECT DISTINCT rid FROM vals JOIN small USING (feature) WHERE isnan(value)
),
per_field AS (
  SELECT r.field_id, bool_and(i.rid IS NOT NULL) AS all_incomplete
  FROM feature_rows r LEFT JOIN incomplete i USING (rid)
  GROUP BY r.field_id
)
SELECT p.field_seq, p.field_id,
       CASE WHEN f.field_id IS NULL THEN 'no_features' ELSE 'incomplete_small' END AS reason,
       CASE WHEN p.geometry IS NULL THEN 'null'
            -- Little-endian WKB: type at bytes 2-5, ring (Polygon) or part (MultiPolygon) count at 6-9.
            WHEN hex(p.geometry[2:5]) IN ('03000000', '06000000') AND hex(p.geometry[6:9]) = '00000000' THEN 'empty'
            ELSE 'ok' END AS geometry_state
FROM field_parcels p LEFT JOIN per_field f ON f.field_id = p.field_id
WHERE f.field_id IS NULL OR f.all_incomplete
