-- Monthly climate per cell over the authoritative daily rows.
WITH days AS (
  SELECT * FROM (SELECT DISTINCT * FROM climate_daily) c
  QUALIFY row_number() OVER (
    PARTITION BY cell_id, obs_date
    ORDER BY (source = 'final') DESC, loaded_at DESC, t_mean_c DESC, t_min_c DESC, t_max_c DESC, precip_mm DESC NULLS LAST
  ) = 1
)
SELECT cell_id,
       CAST(month(obs_date) AS INTEGER) AS month,
       CAST(count(*) AS INTEGER) AS n_days,
       avg(t_mean_c) AS t_mean,
       min(t_min_c) AS t_min,
       max(t_max_c) AS t_max,
       sum(precip_mm) AS precip,
       CAST(count(*) FILTER (WHERE precip_mm >= 1) AS INTEGER) AS wet_days
FROM days
GROUP BY cell_id, month(obs_date)
