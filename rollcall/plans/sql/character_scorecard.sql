-- One profile row per clean catalogue row.
WITH c AS (SELECT DISTINCT name, alignment, publisher FROM character_info), a AS (SELECT publisher, split_part(name, ' (', 1) AS character_name, CAST(sum(appearances) AS BIGINT) AS appearances
      FROM (SELECT 'DC Comics' AS publisher, name, appearances FROM dc_data
            UNION ALL SELECT 'Marvel Comics', name, appearances FROM marvel_data) GROUP BY ALL), s AS (SELECT split_part(name, ' (', 1) AS name,
             avg(CASE WHEN overall_score = '∞' THEN 10000 WHEN overall_score = '-' THEN 0
                      ELSE CAST(overall_score AS INTEGER) END) AS overall_score
      FROM hero_abilities GROUP BY 1), m AS (SELECT split_part(name, ' (', 1) AS name, replace(substr(e, 2, length(e) - 2), '''', '') AS superpower
           FROM (SELECT name, unnest(regexp_extract_all(superpowers, '''[^'']*''|"[^"]*"', 0)) AS e FROM hero_abilities)),
t AS (SELECT lower(character_name) AS k, publisher, CAST(sum(appearances) AS BIGINT) AS appearances FROM a GROUP BY ALL),
p AS (SELECT name, count(DISTINCT superpower) AS n_powers FROM m GROUP BY 1)
SELECT c.name, c.alignment, c.publisher, t.appearances, s.overall_score, coalesce(p.n_powers, 0) AS n_powers
FROM c LEFT JOIN t ON lower(c.name) = t.k AND c.publisher = t.publisher
LEFT JOIN s ON c.name = s.name LEFT JOIN p ON c.name = p.name
