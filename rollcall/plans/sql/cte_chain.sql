-- The five most common powers through a chain of named subqueries.
WITH mentions AS (SELECT replace(substr(e, 2, length(e) - 2), '''', '') AS superpower
                  FROM (SELECT unnest(regexp_extract_all(superpowers, '''[^'']*''|"[^"]*"', 0)) AS e FROM hero_abilities)),
counts AS (SELECT superpower, count(*) AS count FROM mentions GROUP BY superpower)
SELECT superpower, count FROM counts ORDER BY count DESC, superpower LIMIT 5
