-- Rows per tile and acquisition month, late arrivals (over 7 days) and the longest delay.
SELECT tile_id,
       CAST(month(acquired_at) AS INTEGER) AS month,
       count(*) AS n_rows,
       count(*) FILTER (WHERE ingested_at > acquired_at + INTERVAL 7 DAY) AS n_late,
       CAST(max(floor(epoch_us(ingested_at - acquired_at) / 86400000000.0)) AS INTEGER) AS max_delay_days
FROM scene_observations
GROUP BY tile_id, month(acquired_at)
