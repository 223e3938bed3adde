-- Null, NaN and infinite counts and the finite range of every predictor column, with profile membership.
WITH climate AS (
  SELECT s.i * 7 + m.i AS position, s.stat || '_' || (m.i + 4) AS column_name
  FROM (VALUES (0, 'sum_t'), (1, 'sum_prec'), (2, 'median_t'), (3, 'median_prec')) s(i, stat),
       (SELECT range AS i FROM range(7)) m
),
spectral AS (
  SELECT 27 + row_number() OVER (ORDER BY column_index) AS position, column_name
  FROM duckdb_columns()
  WHERE table_name = 'field_features'
    AND len(list_filter(
          ['red', 'nir', 'swir1', 'swir2', 'green', 'blue', 'wrdvi', 'ndre', 'ndyi',
           'median_red', 'median_nir', 'median_swir1', 'median_swir2', 'median_blue', 'median_green'],
          lambda p: starts_with(column_name, p))) > 0
),
large AS (
  SELECT * FROM climate UNION ALL SELECT * FROM spectral
),
predictors AS (
  -- Each value wrapped in a one-element list, so that nulls survive UNPIVOT.
  SELECT list_value(COLUMNS(* EXCLUDE (field_id, area_ha, n_obs, extracted_at))) FROM field_features
),
vals AS (
  SELECT column_name, boxed[1] AS value
  FROM (UNPIVOT predictors ON COLUMNS(*) INTO NAME column_name VALUE boxed)
)
SELECT column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(value)) AS n_nan,
       count(*) FILTER (WHERE isinf(value)) AS n_inf,
       min(value) FILTER (WHERE isfinite(value)) AS min_value,
       max(value) FILTER (WHERE isfinite(value)) AS max_value,
       list_contains([
    'sum_t_4', 'sum_t_5', 'sum_t_6', 'sum_t_7', 'sum_t_8', 'sum_t_9',
    'sum_t_10', 'sum_prec_4', 'sum_prec_6', 'sum_prec_10', 'median_t_4', 'median_t_6',
    'median_t_9', 'median_t_10', 'ndre_S', 'median_red_fitted_8', 'median_nir_fitted_5', 'median_nir_fitted_8',
    'median_swir1_fitted_6', 'median_swir1_fitted_7', 'median_swir1_fitted_8', 'median_green_fitted_7', 'median_green_fitted_8', 'median_swir2_fitted_5'
  ], column_name) AS in_small,
       list_contains([
    'sum_t_4', 'sum_t_5', 'sum_t_6', 'sum_t_7', 'sum_t_8', 'sum_t_9',
    'sum_t_10', 'sum_prec_4', 'sum_prec_5', 'sum_prec_6', 'sum_prec_7', 'sum_prec_8',
    'sum_prec_9', 'sum_prec_10', 'median_t_4', 'median_t_5', 'median_t_6', 'median_t_7',
    'median_t_8', 'median_t_9', 'median_t_10', 'median_prec_4', 'median_prec_5', 'median_prec_6',
    'median_prec_7', 'median_prec_8', 'median_prec_9', 'median_prec_10', 'wrdvi_wNDVI', 'wrdvi_S',
    'wrdvi_A', 'wrdvi_mS', 'wrdvi_mA', 'wrdvi_max', 'wrdvi_end_of_growth', 'ndre_wNDVI',
    'ndre_S', 'ndre_A', 'ndre_mS', 'ndre_mA', 'ndre_max', 'ndyi_doy_max',
    'ndyi_max', 'red_min', 'red_doy_min', 'median_red_fitted_4', 'median_red_fitted_5', 'median_red_fitted_6',
    'median_red_fitted_7', 'median_red_fitted_8', 'median_red_fitted_9', 'median_red_fitted_10', 'nir_max', 'median_nir_fitted_4',
    'median_nir_fitted_5', 'median_nir_fitted_6', 'median_nir_fitted_7', 'median_nir_fitted_8', 'median_nir_fitted_9', 'median_nir_fitted_10',
    'median_blue_fitted_5', 'median_blue_fitted_7', 'median_blue_fitted_8', 'median_blue_fitted_9', 'median_swir1_fitted_5', 'median_swir1_fitted_6',
    'median_swir1_fitted_7', 'median_swir1_fitted_8', 'median_swir1_fitted_9', 'median_green_fitted_5', 'median_green_fitted_6', 'median_green_fitted_7',
    'median_green_fitted_8', 'median_green_fitted_9', 'swir2_min', 'median_swir2_fitted_4', 'median_swir2_fitted_5', 'median_swir2_fitted_6',
    'median_swir2_fitted_7', 'median_swir2_fitted_8', 'median_swir2_fitted_9', 'median_swir2_fitted_10'
  ], column_name) AS in_optimized,
       column_name IN (SELECT column_name FROM large) AS in_large
FROM vals
GROUP BY column_name
