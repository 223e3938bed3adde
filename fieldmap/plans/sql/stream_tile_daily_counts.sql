-- Accepted observations (ingested at most 30 days after acquisition) per tile and day.
SELECT tile_id, CAST(acquired_at AS DATE) AS day, count(*) AS n_rows, count(DISTINCT field_id) AS n_fields
FROM scene_observations
WHERE ingested_at <= acquired_at + INTERVAL 30 DAY
GROUP BY tile_id, CAST(acquired_at AS DATE)
