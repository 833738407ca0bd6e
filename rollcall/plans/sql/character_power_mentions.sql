-- One row per quoted list element, quotes and apostrophes removed.
SELECT split_part(name, ' (', 1) AS name,
       replace(substr(e, 2, length(e) - 2), '''', '') AS superpower
FROM (SELECT name, unnest(regexp_extract_all(superpowers, '''[^'']*''|"[^"]*"', 0)) AS e FROM hero_abilities)
