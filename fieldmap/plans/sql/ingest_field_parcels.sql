-- Type, parts, rings and vertices of every parcel row, and whether every ring is closed with four or more points.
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
ring_stats AS (
  SELECT r.field_seq, r.n_points,
         coalesce(r.n_points >= 4 AND f.x = l.x AND f.y = l.y, false) AS closed_ok
  FROM rings r
  LEFT JOIN points f ON f.field_seq = r.field_seq AND f.part = r.part AND f.ring = r.ring AND f.i = 0
  LEFT JOIN points l ON l.field_seq = r.field_seq AND l.part = r.part AND l.ring = r.ring AND l.i = r.n_points - 1
),
per_geom AS (
  SELECT field_seq, count(*) AS n_rings, sum(n_points) AS n_vertices, bool_and(closed_ok) AS all_closed
  FROM ring_stats GROUP BY field_seq
)
SELECT p.field_seq, p.field_id,
       CASE g.gtype WHEN 3 THEN 'Polygon' WHEN 6 THEN 'MultiPolygon' END AS geom_type,
       CAST(CASE WHEN p.geometry IS NULL THEN NULL
                 WHEN g.gtype = 3 THEN CASE WHEN coalesce(s.n_rings, 0) > 0 THEN 1 ELSE 0 END
                 ELSE g.n END AS INTEGER) AS n_parts,
       CAST(CASE WHEN p.geometry IS NOT NULL THEN coalesce(s.n_rings, 0) END AS INTEGER) AS n_rings,
       CAST(CASE WHEN p.geometry IS NOT NULL THEN coalesce(s.n_vertices, 0) END AS INTEGER) AS n_vertices,
       coalesce(p.geometry IS NOT NULL AND s.n_rings > 0 AND s.all_closed, false) AS usable
FROM field_parcels p
LEFT JOIN geoms g USING (field_seq)
LEFT JOIN per_geom s USING (field_seq)
