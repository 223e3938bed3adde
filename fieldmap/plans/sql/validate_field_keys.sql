-- Key problems between the feature table and the field layer, one row per field and issue.
WITH f AS (SELECT field_id, count(*) AS n FROM field_features GROUP BY field_id),
     p AS (SELECT field_id, count(*) AS n FROM field_parcels GROUP BY field_id)
SELECT field_id, 'duplicate_feature' AS issue, n AS n_rows FROM f WHERE n > 1
UNION ALL
SELECT field_id, 'duplicate_parcel', n FROM p WHERE n > 1
UNION ALL
SELECT f.field_id, 'no_parcel', f.n FROM f LEFT JOIN p USING (field_id) WHERE p.field_id IS NULL
UNION ALL
SELECT p.field_id, 'no_features', p.n FROM p LEFT JOIN f USING (field_id) WHERE f.field_id IS NULL
