-- Per publisher, the ten 'good' catalogue characters ranked by appearances (ASC, NULLs last, ties by name),
-- matched on lower-cased name and equal publisher.
WITH c AS (SELECT DISTINCT name, alignment, publisher FROM character_info),
a AS (SELECT publisher, split_part(name, ' (', 1) AS character_name, CAST(sum(appearances) AS BIGINT) AS appearances
      FROM (SELECT 'DC Comics' AS publisher, name, appearances FROM dc_data
            UNION ALL SELECT 'Marvel Comics', name, appearances FROM marvel_data) GROUP BY ALL),
m AS (SELECT c.name, c.publisher, a.appearances FROM c JOIN a
      ON lower(c.name) = lower(a.character_name) AND c.publisher = a.publisher WHERE c.alignment = 'good')
SELECT name, publisher, appearances FROM m
QUALIFY row_number() OVER (PARTITION BY publisher ORDER BY appearances ASC NULLS LAST, name) <= 10
ORDER BY publisher, appearances ASC NULLS LAST, name
