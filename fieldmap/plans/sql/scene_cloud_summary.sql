-- Scenes delivered per tile and month and their cloudiness.
WITH scenes AS (
  SELECT scene_id, min(tile_id) AS tile_id, min(acquired_at) AS acquired_at, min(cloud_cover) AS cloud_cover
  FROM scene_observations GROUP BY scene_id
)
SELECT tile_id,
       CAST(month(acquired_at) AS INTEGER) AS month,
       count(*) AS n_scenes,
       avg(cloud_cover) AS mean_cloud,
       count(*) FILTER (WHERE cloud_cover < 20) AS n_clear_scenes
FROM scenes
GROUP BY tile_id, month(acquired_at)
