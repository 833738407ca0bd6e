-- Per power: holders, their highest mean score and the holder with it (ties by name).
WITH m AS (SELECT split_part(name, ' (', 1) AS name, replace(substr(e, 2, length(e) - 2), '''', '') AS superpower
           FROM (SELECT name, unnest(regexp_extract_all(superpowers, '''[^'']*''|"[^"]*"', 0)) AS e FROM hero_abilities)), s AS (SELECT split_part(name, ' (', 1) AS name,
             avg(CASE WHEN overall_score = '∞' THEN 10000 WHEN overall_score = '-' THEN 0
                      ELSE CAST(overall_score AS INTEGER) END) AS overall_score
      FROM hero_abilities GROUP BY 1),
h AS (SELECT DISTINCT m.superpower, m.name, s.overall_score FROM m LEFT JOIN s ON m.name = s.name)
SELECT superpower, count(*) AS n_names, max(overall_score) AS max_score,
       arg_min(name, struct_pack(neg := -overall_score, n := name)) FILTER (WHERE overall_score IS NOT NULL) AS top_name
FROM h GROUP BY 1
