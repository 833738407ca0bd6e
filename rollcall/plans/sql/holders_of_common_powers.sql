-- Base names with exactly five mentions of the five most common powers.
WITH m AS (SELECT split_part(name, ' (', 1) AS name, replace(substr(e, 2, length(e) - 2), '''', '') AS superpower
           FROM (SELECT name, unnest(regexp_extract_all(superpowers, '''[^'']*''|"[^"]*"', 0)) AS e FROM hero_abilities)),
top AS (SELECT superpower FROM m GROUP BY 1 ORDER BY count(*) DESC, superpower LIMIT 5)
SELECT name FROM m WHERE superpower IN (SELECT superpower FROM top) GROUP BY name HAVING count(*) = 5
