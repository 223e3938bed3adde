-- Missing season days and days without precipitation per climate cell.
WITH season AS (
  SELECT cell_id, obs_date, bool_and(precip_mm IS NULL) AS no_precip
  FROM climate_daily
  WHERE obs_date BETWEEN DATE '2024-04-01' AND DATE '2024-10-31'
  GROUP BY cell_id, obs_date
),
cells AS (SELECT DISTINCT cell_id FROM climate_daily)
SELECT c.cell_id,
       CAST(count(s.obs_date) AS INTEGER) AS n_days,
       CAST(214 - count(s.obs_date) AS INTEGER) AS missing_days,
       CAST(count(*) FILTER (WHERE s.no_precip) AS INTEGER) AS null_precip_days
FROM cells c LEFT JOIN season s USING (cell_id)
GROUP BY c.cell_id
