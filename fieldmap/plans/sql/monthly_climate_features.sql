-- Monthly climate sums and daily medians per field, April to October, from its cell.
WITH days AS (
  SELECT * FROM (SELECT DISTINCT * FROM climate_daily) c
  QUALIFY row_number() OVER (
    PARTITION BY cell_id, obs_date
    ORDER BY (source = 'final') DESC, loaded_at DESC, t_mean_c DESC, t_min_c DESC, t_max_c DESC, precip_mm DESC NULLS LAST
  ) = 1
),
cells AS (
  SELECT field_id, climate_cell FROM field_parcels
  QUALIFY row_number() OVER (PARTITION BY field_id ORDER BY field_seq DESC) = 1
)
SELECT f.field_id,
       CAST(month(d.obs_date) AS INTEGER) AS month,
       CAST(count(*) AS INTEGER) AS n_days,
       sum(d.t_mean_c) AS sum_t,
       sum(d.precip_mm) AS sum_prec,
       median(d.t_mean_c) AS median_t,
       median(d.precip_mm) AS median_prec
FROM cells f JOIN days d ON d.cell_id = f.climate_cell
WHERE month(d.obs_date) BETWEEN 4 AND 10
GROUP BY f.field_id, month(d.obs_date)
