-- One row per scene: tile, sensor, time, cloud cover, fields observed and complete rows.
WITH cur AS (
  SELECT * FROM (SELECT DISTINCT * FROM scene_observations) o
  QUALIFY row_number() OVER (
    PARTITION BY field_id, scene_id
    ORDER BY ingested_at DESC, blue DESC NULLS LAST, green DESC NULLS LAST, red DESC NULLS LAST,
             nir DESC NULLS LAST, swir1 DESC NULLS LAST, swir2 DESC NULLS LAST, cloud_cover DESC, qa_pixel DESC
  ) = 1
)
SELECT scene_id,
       min(tile_id) AS tile_id,
       min(sensor) AS sensor,
       min(acquired_at) AS acquired_at,
       min(cloud_cover) AS cloud_cover,
       count(DISTINCT field_id) AS n_fields,
       count(*) FILTER (WHERE blue IS NOT NULL AND green IS NOT NULL AND red IS NOT NULL
                          AND nir IS NOT NULL AND swir1 IS NOT NULL AND swir2 IS NOT NULL) AS n_complete
FROM cur
GROUP BY scene_id
