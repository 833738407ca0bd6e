-- Per alignment (good, bad), the ten most mentioned powers through a lower-cased name match.
WITH c AS (SELECT DISTINCT name, alignment, publisher FROM character_info), m AS (SELECT split_part(name, ' (', 1) AS name, replace(substr(e, 2, length(e) - 2), '''', '') AS superpower
           FROM (SELECT name, unnest(regexp_extract_all(superpowers, '''[^'']*''|"[^"]*"', 0)) AS e FROM hero_abilities)),
p AS (SELECT m.superpower, c.alignment, count(*) AS count FROM m JOIN c ON lower(m.name) = lower(c.name)
      WHERE c.alignment IN ('good', 'bad') GROUP BY ALL)
SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY alignment ORDER BY count DESC, superpower) <= 10
