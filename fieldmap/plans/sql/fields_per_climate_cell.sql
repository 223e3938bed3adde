-- Fields and declared area per climate cell, and whether the cell has climate rows.
SELECT p.climate_cell,
       count(DISTINCT p.field_id) AS n_fields,
       sum(p.area_ha) AS area_ha,
       bool_or(c.cell_id IS NOT NULL) AS has_climate
FROM field_parcels p
LEFT JOIN (SELECT DISTINCT cell_id FROM climate_daily) c ON c.cell_id = p.climate_cell
GROUP BY p.climate_cell
