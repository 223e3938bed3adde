-- Map rows, fields, declared and geometric hectares per class of the vector crop map.
WITH RECURSIVE
-- Little-endian 2-D WKB is walked ring by ring: a state is the byte offset
-- (1-based) of the next ring, the rings left in the current polygon and the
-- polygons left after it.  A ring is a point count followed by x, y doubles.
geoms AS (
  SELECT field_seq, geometry AS g, CAST(CAST('0x' || substr(hex(geometry[2:2 + 3]), 7, 2) || substr(hex(geometry[2:2 + 3]), 5, 2) || substr(hex(geometry[2:2 + 3]), 3, 2) || substr(hex(geometry[2:2 + 3]), 1, 2) AS UBIGINT) AS BIGINT) AS gtype, CAST(CAST('0x' || substr(hex(geometry[6:6 + 3]), 7, 2) || substr(hex(geometry[6:6 + 3]), 5, 2) || substr(hex(geometry[6:6 + 3]), 3, 2) || substr(hex(geometry[6:6 + 3]), 1, 2) AS UBIGINT) AS BIGINT) AS n
  FROM field_parcels WHERE geometry IS NOT NULL
),
walk(field_seq, g, part, ring, off, rings_left, parts_left) AS (
  SELECT field_seq, g, 0, 0, CAST(10 AS BIGINT), n, CAST(0 AS BIGINT) FROM geoms WHERE gtype = 3
  UNION ALL
  SELECT field_seq, g, 0, 0, CAST(19 AS BIGINT), CAST(CAST('0x' || substr(hex(g[15:15 + 3]), 7, 2) || substr(hex(g[15:15 + 3]), 5, 2) || substr(hex(g[15:15 + 3]), 3, 2) || substr(hex(g[15:15 + 3]), 1, 2) AS UBIGINT) AS BIGINT), n - 1 FROM geoms WHERE gtype = 6 AND n > 0
  UNION ALL
  SELECT field_seq, g,
         CASE WHEN rings_left > 0 THEN part ELSE part + 1 END,
         CASE WHEN rings_left > 0 THEN ring + 1 ELSE 0 END,
         CASE WHEN rings_left > 0 THEN off + 4 + 16 * CAST(CAST('0x' || substr(hex(g[off:off + 3]), 7, 2) || substr(hex(g[off:off + 3]), 5, 2) || substr(hex(g[off:off + 3]), 3, 2) || substr(hex(g[off:off + 3]), 1, 2) AS UBIGINT) AS BIGINT) ELSE off + 9 END,
         CASE WHEN rings_left > 0 THEN rings_left - 1 ELSE CAST(CAST('0x' || substr(hex(g[off + 5:off + 5 + 3]), 7, 2) || substr(hex(g[off + 5:off + 5 + 3]), 5, 2) || substr(hex(g[off + 5:off + 5 + 3]), 3, 2) || substr(hex(g[off + 5:off + 5 + 3]), 1, 2) AS UBIGINT) AS BIGINT) END,
         CASE WHEN rings_left > 0 THEN parts_left ELSE parts_left - 1 END
  FROM walk WHERE rings_left > 0 OR parts_left > 0
),
rings AS (
  SELECT field_seq, g, part, ring, off, CAST(CAST('0x' || substr(hex(g[off:off + 3]), 7, 2) || substr(hex(g[off:off + 3]), 5, 2) || substr(hex(g[off:off + 3]), 3, 2) || substr(hex(g[off:off + 3]), 1, 2) AS UBIGINT) AS BIGINT) AS n_points FROM walk WHERE rings_left > 0
),
point_bits AS (
  SELECT field_seq, part, ring, i,
         CAST('0x' || substr(hex(g[off + 4 + 16 * i:off + 4 + 16 * i + 7]), 15, 2) || substr(hex(g[off + 4 + 16 * i:off + 4 + 16 * i + 7]), 13, 2) || substr(hex(g[off + 4 + 16 * i:off + 4 + 16 * i + 7]), 11, 2) || substr(hex(g[off + 4 + 16 * i:off + 4 + 16 * i + 7]), 9, 2) || substr(hex(g[off + 4 + 16 * i:off + 4 + 16 * i + 7]), 7, 2) || substr(hex(g[off + 4 + 16 * i:off + 4 + 16 * i + 7]), 5, 2) || substr(hex(g[off + 4 + 16 * i:off + 4 + 16 * i + 7]), 3, 2) || substr(hex(g[off + 4 + 16 * i:off + 4 + 16 * i + 7]), 1, 2) AS UBIGINT) AS xb,
         CAST('0x' || substr(hex(g[off + 12 + 16 * i:off + 12 + 16 * i + 7]), 15, 2) || substr(hex(g[off + 12 + 16 * i:off + 12 + 16 * i + 7]), 13, 2) || substr(hex(g[off + 12 + 16 * i:off + 12 + 16 * i + 7]), 11, 2) || substr(hex(g[off + 12 + 16 * i:off + 12 + 16 * i + 7]), 9, 2) || substr(hex(g[off + 12 + 16 * i:off + 12 + 16 * i + 7]), 7, 2) || substr(hex(g[off + 12 + 16 * i:off + 12 + 16 * i + 7]), 5, 2) || substr(hex(g[off + 12 + 16 * i:off + 12 + 16 * i + 7]), 3, 2) || substr(hex(g[off + 12 + 16 * i:off + 12 + 16 * i + 7]), 1, 2) AS UBIGINT) AS yb
  FROM (SELECT *, unnest(range(n_points)) AS i FROM rings)
),
points AS (
  -- IEEE 754 doubles rebuilt exactly from their bits (finite, normal values).
  SELECT field_seq, part, ring, i,
         (1 - 2 * CAST(xb >> 63 AS INTEGER)) * (1 + CAST(xb & 4503599627370495 AS DOUBLE) / 4503599627370496.0)
           * pow(2.0, CAST((xb >> 52) & 2047 AS INTEGER) - 1023) AS x,
         (1 - 2 * CAST(yb >> 63 AS INTEGER)) * (1 + CAST(yb & 4503599627370495 AS DOUBLE) / 4503599627370496.0)
           * pow(2.0, CAST((yb >> 52) & 2047 AS INTEGER) - 1023) AS y
  FROM point_bits
),
terms AS (
  -- Shoelace terms relative to the ring's first vertex, the ring closed implicitly.
  SELECT field_seq, part, ring, i,
         x - first_value(x) OVER w AS dx, y - first_value(y) OVER w AS dy,
         coalesce(lead(x) OVER w, first_value(x) OVER w) - first_value(x) OVER w AS nx,
         coalesce(lead(y) OVER w, first_value(y) OVER w) - first_value(y) OVER w AS ny,
         count(*) OVER (PARTITION BY field_seq, part, ring) AS n
  FROM points
  WINDOW w AS (PARTITION BY field_seq, part, ring ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
ring_areas AS (
  SELECT field_seq, part, ring, CASE WHEN any_value(n) < 3 THEN 0.0 ELSE abs(sum(dx * ny - nx * dy)) / 2.0 END AS a
  FROM terms GROUP BY field_seq, part, ring
),
areas AS (
  SELECT field_seq, sum(CASE WHEN ring = 0 THEN a ELSE -a END) AS area FROM ring_areas GROUP BY field_seq
),
map_rows AS (
  WITH model AS (
    SELECT * FROM crop_models WHERE model_id = 'crop-small-tuned-v2'
  ),
  feature_rows AS (
    SELECT row_number() OVER () AS rid, * FROM field_features
  ),
  predictors AS (
    -- A null and a NaN are both missing values; NaN keeps the row through UNPIVOT.
    SELECT rid, coalesce(COLUMNS(* EXCLUDE (rid, field_id, n_obs, extracted_at)), CAST('NaN' AS DOUBLE))
    FROM feature_rows
  ),
  vals AS (
    UNPIVOT predictors ON COLUMNS(* EXCLUDE (rid)) INTO NAME feature VALUE value
  ),
  model_vals AS (
    SELECT v.* FROM vals v JOIN (SELECT unnest(features) AS feature FROM model) f USING (feature)
  ),
  trees AS (
    SELECT DISTINCT ON (tree_id) t.* FROM model_trees t JOIN model m USING (model_id)
  ),
  tree_splits AS (
    SELECT tree_id, unnest(range(len(splits))) AS level, unnest(splits) AS s FROM trees
  ),
  passes AS (
    SELECT v.rid, sp.tree_id, sp.level,
           CASE WHEN v.value IS NULL OR isnan(v.value) THEN m.missing_passes
                ELSE CAST(v.value AS FLOAT) > sp.s.border END AS passed
    FROM tree_splits sp JOIN model_vals v ON v.feature = sp.s.feature CROSS JOIN model m
  ),
  leaf AS (
    SELECT rid, tree_id, CAST(sum(CASE WHEN passed THEN 1 << level ELSE 0 END) AS INTEGER) AS leaf
    FROM passes GROUP BY rid, tree_id
  ),
  leaf_values AS (
    SELECT l.rid, unnest(range(len(t.leaves[l.leaf + 1]))) AS pos, unnest(t.leaves[l.leaf + 1]) AS v
    FROM leaf l JOIN trees t USING (tree_id)
  ),
  scores AS (
    SELECT rid, pos, any_value(m.scale) * sum(v) + any_value(m.bias)[pos + 1] AS score,
           any_value(m.labels)[pos + 1] AS label
    FROM leaf_values CROSS JOIN model m GROUP BY rid, pos
  ),
  classes AS (
    SELECT rid, CAST(arg_max(label, (score, -pos)) AS INTEGER) AS class FROM scores GROUP BY rid
  ),
  dictionary(class_id, name) AS (
    VALUES (1, 'winter wheat'), (2, 'spring oats'), (3, 'spring barley'), (4, 'spring rye'),
           (5, 'corn'), (6, 'soybean'), (7, 'sunflower'), (8, 'sugar beet'), (9, 'rapeseed'),
           (10, 'sorghum'), (11, 'potato'), (12, 'cotton'), (13, 'spring wheat'),
           (14, 'winter oats'), (15, 'winter barley'), (16, 'winter rye')
  ),
  scored AS (
    SELECT r.field_id, c.class FROM classes c JOIN feature_rows r USING (rid)
  )
  SELECT p.field_id, p.field_seq, CAST(coalesce(s.class, 0) AS INTEGER) AS class, d.name AS class_name, p.geometry
  FROM field_parcels p
  LEFT JOIN scored s ON s.field_id = p.field_id
  LEFT JOIN dictionary d ON d.class_id = s.class
),
map_areas AS (
  SELECT m.class, m.class_name, m.field_id, p.area_ha,
         CASE WHEN p.geometry IS NULL THEN NULL ELSE coalesce(a.area, 0.0) / 10000.0 END AS geom_area_ha
  FROM map_rows m
  JOIN field_parcels p USING (field_seq)
  LEFT JOIN areas a USING (field_seq)
)
SELECT class, max(class_name) AS class_name, count(*) AS n_rows, count(DISTINCT field_id) AS n_fields,
       sum(area_ha) AS declared_ha, sum(geom_area_ha) AS geometry_ha
FROM map_areas
GROUP BY class
