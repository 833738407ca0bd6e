-- The overall top ten by appearances, joined to the mean score of the exactly equal base name.
WITH c AS (SELECT DISTINCT name, alignment, publisher FROM character_info),
a AS (SELECT publisher, split_part(name, ' (', 1) AS character_name, CAST(sum(appearances) AS BIGINT) AS appearances
      FROM (SELECT 'DC Comics' AS publisher, name, appearances FROM dc_data
            UNION ALL SELECT 'Marvel Comics', name, appearances FROM marvel_data) GROUP BY ALL),
top AS (SELECT c.name, c.publisher, a.appearances FROM c JOIN a
        ON lower(c.name) = lower(a.character_name) AND c.publisher = a.publisher
        ORDER BY a.appearances DESC NULLS LAST, c.name, c.publisher LIMIT 10),
s AS (SELECT split_part(name, ' (', 1) AS name,
             avg(CASE WHEN overall_score = '∞' THEN 10000 WHEN overall_score = '-' THEN 0
                      ELSE CAST(overall_score AS INTEGER) END) AS overall_score
      FROM hero_abilities GROUP BY 1)
SELECT top.name, top.publisher, top.appearances, s.overall_score FROM top LEFT JOIN s ON top.name = s.name
ORDER BY s.overall_score DESC NULLS LAST, top.appearances DESC NULLS LAST, top.name, top.publisher
