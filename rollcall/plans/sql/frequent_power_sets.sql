-- Frequent sets grow by one power at a time, in order, from the frequent powers.
WITH RECURSIVE held AS (
  SELECT DISTINCT lower(split_part(name, ' (', 1)) AS name, unnest([replace(p[2:-2], '''', '') FOR p IN regexp_extract_all(superpowers, '''[^'']*''|"[^"]*"')]) AS power
  FROM hero_abilities
), least AS (SELECT count(DISTINCT name) / 10.0 AS n FROM held),
sets AS (
  SELECT [power] AS powers, list(name) AS names FROM held GROUP BY power HAVING count(*) >= (SELECT n FROM least)
  UNION ALL
  SELECT list_append(powers, power), list_intersect(sets.names, h.names)
  FROM sets JOIN (SELECT power, list(name) AS names FROM held GROUP BY power) h ON h.power > powers[-1]
  WHERE len(list_intersect(sets.names, h.names)) >= (SELECT n FROM least)
)
SELECT powers, CAST(len(names) AS BIGINT) AS n_characters FROM sets WHERE len(powers) >= 3
