-- The five most mentioned powers, ties by power.
WITH m AS (SELECT replace(substr(e, 2, length(e) - 2), '''', '') AS superpower
           FROM (SELECT unnest(regexp_extract_all(superpowers, '''[^'']*''|"[^"]*"', 0)) AS e FROM hero_abilities))
SELECT superpower, count(*) AS count FROM m GROUP BY 1 ORDER BY count DESC, superpower LIMIT 5
