-- Every (power mention, appearance total) pair on lower-cased base name.
WITH m AS (SELECT split_part(name, ' (', 1) AS name, replace(substr(e, 2, length(e) - 2), '''', '') AS superpower
           FROM (SELECT name, unnest(regexp_extract_all(superpowers, '''[^'']*''|"[^"]*"', 0)) AS e FROM hero_abilities)),
a AS (SELECT DISTINCT publisher, split_part(name, ' (', 1) AS character_name
      FROM (SELECT 'DC Comics' AS publisher, name FROM dc_data UNION ALL SELECT 'Marvel Comics', name FROM marvel_data))
SELECT m.name, m.superpower, a.publisher, a.character_name FROM m JOIN a ON lower(m.name) = lower(a.character_name)
