-- Current observations per field and month: all, low-cloud and complete ones.
WITH cur AS (
  SELECT * FROM (SELECT DISTINCT * FROM scene_observations) o
  QUALIFY row_number() OVER (
    PARTITION BY field_id, scene_id
    ORDER BY ingested_at DESC, blue DESC NULLS LAST, green DESC NULLS LAST, red DESC NULLS LAST,
             nir DESC NULLS LAST, swir1 DESC NULLS LAST, swir2 DESC NULLS LAST, cloud_cover DESC, qa_pixel DESC
  ) = 1
)
SELECT field_id,
       CAST(month(acquired_at) AS INTEGER) AS month,
       count(*) AS n_obs,
       count(*) FILTER (WHERE cloud_cover < 20) AS n_low_cloud,
       count(*) FILTER (WHERE blue IS NOT NULL AND green IS NOT NULL AND red IS NOT NULL
                          AND nir IS NOT NULL AND swir1 IS NOT NULL AND swir2 IS NOT NULL) AS n_complete,
       min(acquired_at) AS first_at,
       max(acquired_at) AS last_at
FROM cur
GROUP BY field_id, month(acquired_at)
