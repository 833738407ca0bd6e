-- The ten base names with the most appearances in each universe of each publisher.
WITH u AS (SELECT publisher, split_part(name, ' (', 1) AS character_name, appearances,
             CASE WHEN contains(name, ' (') AND ends_with(name, ')')
                  THEN regexp_extract(name, '^.* \((.*)\)$', 1) END AS universe
      FROM (SELECT 'DC Comics' AS publisher, name, appearances FROM dc_data
            UNION ALL SELECT 'Marvel Comics', name, appearances FROM marvel_data)),
g AS (SELECT publisher, universe, character_name, CAST(sum(appearances) AS BIGINT) AS appearances
      FROM u WHERE universe IS NOT NULL GROUP BY ALL)
SELECT * FROM g
QUALIFY row_number() OVER (PARTITION BY publisher, universe ORDER BY appearances DESC NULLS LAST, character_name) <= 10
