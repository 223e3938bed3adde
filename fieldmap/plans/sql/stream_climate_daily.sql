-- The merged daily climate table after every load has streamed in.
SELECT cell_id, obs_date, t_mean_c, precip_mm, source, loaded_at
FROM (SELECT DISTINCT * FROM climate_daily) c
QUALIFY row_number() OVER (
  PARTITION BY cell_id, obs_date
  ORDER BY (source = 'final') DESC, loaded_at DESC, t_mean_c DESC, t_min_c DESC, t_max_c DESC, precip_mm DESC NULLS LAST
) = 1
