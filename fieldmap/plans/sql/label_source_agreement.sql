-- Agreement of two label sources on the same field and season.
WITH per_source AS (
  SELECT field_id, season, source,
         arg_max(crop_class, (labelled_at, -crop_class)) AS crop_class
  FROM crop_labels
  WHERE crop_class BETWEEN 1 AND 16
  GROUP BY field_id, season, source
)
SELECT a.season, a.source AS source_a, b.source AS source_b,
       count(*) AS n_fields,
       count(*) FILTER (WHERE a.crop_class = b.crop_class) AS n_agree,
       count(*) FILTER (WHERE a.crop_class = b.crop_class) / count(*) AS agreement
FROM per_source a JOIN per_source b
  ON a.field_id = b.field_id AND a.season = b.season AND a.source < b.source
GROUP BY a.season, a.source, b.source
