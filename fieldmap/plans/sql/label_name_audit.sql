-- Label rows by how their typed crop name relates to their class ID.
WITH dictionary(class_id, name) AS (
  VALUES (1, 'winter wheat'), (2, 'spring oats'), (3, 'spring barley'), (4, 'spring rye'),
         (5, 'corn'), (6, 'soybean'), (7, 'sunflower'), (8, 'sugar beet'), (9, 'rapeseed'),
         (10, 'sorghum'), (11, 'potato'), (12, 'cotton'), (13, 'spring wheat'),
         (14, 'winter oats'), (15, 'winter barley'), (16, 'winter rye')
),
named AS (
  SELECT l.crop_class, l.crop_name, d.class_id AS name_class
  FROM crop_labels l
  LEFT JOIN dictionary d
    ON d.name = trim(regexp_replace(lower(l.crop_name), '[\s\x{00A0}\x{2007}\x{202F}]+', ' ', 'g'))
)
SELECT n.crop_class,
       CASE
         WHEN n.crop_name IS NULL THEN 'null_name'
         WHEN n.name_class IS NULL THEN 'unknown_name'
         WHEN n.name_class = n.crop_class AND n.crop_name = d.name THEN 'match'
         WHEN n.name_class = n.crop_class THEN 'match_after_cleanup'
         ELSE 'mismatch'
       END AS status,
       count(*) AS n_rows
FROM named n LEFT JOIN dictionary d ON d.class_id = n.crop_class
GROUP BY ALL
