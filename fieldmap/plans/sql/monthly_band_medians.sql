-- Median of each band per field and calendar month over current observations.
WITH cur AS (
  SELECT * FROM (SELECT DISTINCT * FROM scene_observations) o
  QUALIFY row_number() OVER (
    PARTITION BY field_id, scene_id
    ORDER BY ingested_at DESC, blue DESC NULLS LAST, green DESC NULLS LAST, red DESC NULLS LAST,
             nir DESC NULLS LAST, swir1 DESC NULLS LAST, swir2 DESC NULLS LAST, cloud_cover DESC, qa_pixel DESC
  ) = 1
),
long AS (
  UNPIVOT (SELECT field_id, acquired_at, blue, green, red, nir, swir1, swir2 FROM cur)
  ON blue, green, red, nir, swir1, swir2 INTO NAME band VALUE value
)
SELECT field_id, band, CAST(month(acquired_at) AS INTEGER) AS month,
       median(CAST(value AS DOUBLE)) AS median_value,
       CAST(count(*) AS INTEGER) AS n_values
FROM long
WHERE value IS NOT NULL
GROUP BY field_id, band, month(acquired_at)
