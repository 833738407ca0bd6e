-- Rows, distinct base names and appearances per universe and publisher.
WITH u AS (SELECT publisher, split_part(name, ' (', 1) AS character_name, appearances,
             CASE WHEN contains(name, ' (') AND ends_with(name, ')')
                  THEN regexp_extract(name, '^.* \((.*)\)$', 1) END AS universe
      FROM (SELECT 'DC Comics' AS publisher, name, appearances FROM dc_data
            UNION ALL SELECT 'Marvel Comics', name, appearances FROM marvel_data))
SELECT publisher, universe, count(*) AS n_rows, count(DISTINCT character_name) AS n_names,
       CAST(sum(appearances) AS BIGINT) AS appearances
FROM u WHERE universe IS NOT NULL GROUP BY ALL
