-- Base names spelled several ways, differing only by case, within one publisher.
WITH a AS (SELECT publisher, split_part(name, ' (', 1) AS character_name, CAST(sum(appearances) AS BIGINT) AS appearances
      FROM (SELECT 'DC Comics' AS publisher, name, appearances FROM dc_data
            UNION ALL SELECT 'Marvel Comics', name, appearances FROM marvel_data) GROUP BY ALL)
SELECT publisher, lower(character_name) AS name_key, count(DISTINCT character_name) AS n_spellings,
       CAST(sum(appearances) AS BIGINT) AS appearances
FROM a GROUP BY 1, 2 HAVING count(DISTINCT character_name) >= 2
