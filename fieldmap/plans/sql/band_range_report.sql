-- Per tile and band: rows, nulls, values outside 0..1 (NaN included) and the valid range.
WITH long AS (
  UNPIVOT (SELECT tile_id, blue, green, red, nir, swir1, swir2 FROM scene_observations)
  ON blue, green, red, nir, swir1, swir2 INTO NAME band VALUE value
),
rows_per_tile AS (SELECT tile_id, count(*) AS n_rows FROM scene_observations GROUP BY tile_id),
bands AS (SELECT unnest(['blue', 'green', 'red', 'nir', 'swir1', 'swir2']) AS band),
stats AS (
  SELECT tile_id, band,
         count(*) FILTER (WHERE isnan(value) OR value < 0 OR value > 1) AS n_out,
         min(value) FILTER (WHERE NOT isnan(value) AND value BETWEEN 0 AND 1) AS min_value,
         max(value) FILTER (WHERE NOT isnan(value) AND value BETWEEN 0 AND 1) AS max_value,
         count(*) AS n_present
  FROM long GROUP BY tile_id, band
)
SELECT t.tile_id, b.band, t.n_rows,
       t.n_rows - coalesce(s.n_present, 0) AS n_null,
       coalesce(s.n_out, 0) AS n_out,
       s.min_value, s.max_value
FROM rows_per_tile t CROSS JOIN bands b
LEFT JOIN stats s ON s.tile_id = t.tile_id AND s.band = b.band
