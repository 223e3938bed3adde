-- Parcel rows edited strictly after 2024-01-01 00:00:00 UTC, with whether they hold a geometry.
SELECT field_seq, field_id, updated_at,
       (CASE WHEN geometry IS NULL THEN 'null'
            -- Little-endian WKB: type at bytes 2-5, ring (Polygon) or part (MultiPolygon) count at 6-9.
            WHEN hex(geometry[2:5]) IN ('03000000', '06000000') AND hex(geometry[6:9]) = '00000000' THEN 'empty'
            ELSE 'ok' END) = 'ok' AS has_geometry
FROM field_parcels
WHERE updated_at > TIMESTAMPTZ '2024-01-01 00:00:00+00'
