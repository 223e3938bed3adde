-- Large profile: the 28 monthly climate columns (month fastest), then every column
-- with a spectral prefix (plain, case-sensitive) in table order.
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
)
SELECT CAST(position AS INTEGER) AS position, column_name,
       column_name IN (SELECT unnest(features) FROM crop_models WHERE model_id = 'crop-large-v1') AS in_model
FROM large
