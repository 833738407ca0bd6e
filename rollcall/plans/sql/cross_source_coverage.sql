-- Which sources mention each lower-cased base name.
WITH k AS (
  SELECT lower(split_part(name, ' (', 1)) AS name_key, 1 AS src FROM character_info WHERE name IS NOT NULL
  UNION ALL SELECT lower(split_part(name, ' (', 1)), 2 FROM dc_data WHERE name IS NOT NULL
  UNION ALL SELECT lower(split_part(name, ' (', 1)), 3 FROM marvel_data WHERE name IS NOT NULL
  UNION ALL SELECT lower(split_part(name, ' (', 1)), 4 FROM hero_abilities WHERE name IS NOT NULL)
SELECT name_key, bool_or(src = 1) AS in_characters, bool_or(src = 2) AS in_dc,
       bool_or(src = 3) AS in_marvel, bool_or(src = 4) AS in_abilities
FROM k GROUP BY 1
