-- One label per field and season, conflicts and name mismatches flagged.
WITH dictionary(class_id, name) AS (
  VALUES (1, 'winter wheat'), (2, 'spring oats'), (3, 'spring barley'), (4, 'spring rye'),
         (5, 'corn'), (6, 'soybean'), (7, 'sunflower'), (8, 'sugar beet'), (9, 'rapeseed'),
         (10, 'sorghum'), (11, 'potato'), (12, 'cotton'), (13, 'spring wheat'),
         (14, 'winter oats'), (15, 'winter barley'), (16, 'winter rye')
),
named AS (
  SELECT l.*, d.class_id AS name_class
  FROM crop_labels l
  LEFT JOIN dictionary d
    ON d.name = trim(regexp_replace(lower(l.crop_name), '[\s\x{00A0}\x{2007}\x{202F}]+', ' ', 'g'))
  WHERE l.crop_class BETWEEN 1 AND 16
)
SELECT field_id, season,
       CAST(arg_max(crop_class, (labelled_at, -crop_class)) AS INTEGER) AS crop_class,
       CAST(count(DISTINCT crop_class) AS INTEGER) AS n_labels,
       count(DISTINCT crop_class) > 1 AS conflict,
       coalesce(bool_or(name_class IS NOT NULL AND name_class <> crop_class), false) AS name_mismatch
FROM named
GROUP BY field_id, season
