-- Per publisher, the ten most mentioned powers through the lower-cased base name match.
WITH m AS (SELECT split_part(name, ' (', 1) AS name, replace(substr(e, 2, length(e) - 2), '''', '') AS superpower
           FROM (SELECT name, unnest(regexp_extract_all(superpowers, '''[^'']*''|"[^"]*"', 0)) AS e FROM hero_abilities)),
a AS (SELECT DISTINCT publisher, split_part(name, ' (', 1) AS character_name
      FROM (SELECT 'DC Comics' AS publisher, name FROM dc_data UNION ALL SELECT 'Marvel Comics', name FROM marvel_data)),
p AS (SELECT m.superpower, a.publisher, count(*) AS count FROM m JOIN a ON lower(m.name) = lower(a.character_name) GROUP BY ALL)
SELECT superpower, publisher, count FROM p
QUALIFY row_number() OVER (PARTITION BY publisher ORDER BY count DESC, superpower) <= 10
ORDER BY publisher, count DESC, superpower
