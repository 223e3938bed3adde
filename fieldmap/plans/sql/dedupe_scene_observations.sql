-- Current version of every field's observation in every scene: the latest ingested_at.
SELECT field_id, scene_id, tile_id, sensor, acquired_at, cloud_cover, blue, green, red, nir, swir1, swir2,
       qa_pixel, ingested_at
FROM (SELECT DISTINCT * FROM scene_observations) o
QUALIFY row_number() OVER (
  PARTITION BY field_id, scene_id
  ORDER BY ingested_at DESC, blue DESC NULLS LAST, green DESC NULLS LAST, red DESC NULLS LAST,
           nir DESC NULLS LAST, swir1 DESC NULLS LAST, swir2 DESC NULLS LAST, cloud_cover DESC, qa_pixel DESC
) = 1
