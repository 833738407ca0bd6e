-- Matched pairs and unmatched rows of each side of the name-and-publisher match.
WITH c AS (SELECT DISTINCT name, alignment, publisher FROM character_info),
a AS (SELECT DISTINCT publisher, split_part(name, ' (', 1) AS character_name
      FROM (SELECT 'DC Comics' AS publisher, name FROM dc_data UNION ALL SELECT 'Marvel Comics', name FROM marvel_data))
SELECT 'matched' AS match_status, (SELECT count(*) FROM c JOIN a ON lower(c.name) = lower(a.character_name) AND c.publisher = a.publisher) AS n_rows
UNION ALL SELECT 'only_characters', (SELECT count(*) FROM c WHERE NOT EXISTS
  (SELECT 1 FROM a WHERE lower(c.name) = lower(a.character_name) AND c.publisher = a.publisher))
UNION ALL SELECT 'only_appearances', (SELECT count(*) FROM a WHERE NOT EXISTS
  (SELECT 1 FROM c WHERE lower(c.name) = lower(a.character_name) AND c.publisher = a.publisher))
