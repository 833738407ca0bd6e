-- Clean catalogue rows matching two or more appearance totals.
WITH c AS (SELECT DISTINCT name, alignment, publisher FROM character_info), a AS (SELECT publisher, split_part(name, ' (', 1) AS character_name, CAST(sum(appearances) AS BIGINT) AS appearances
      FROM (SELECT 'DC Comics' AS publisher, name, appearances FROM dc_data
            UNION ALL SELECT 'Marvel Comics', name, appearances FROM marvel_data) GROUP BY ALL)
SELECT c.name, c.alignment, c.publisher, count(*) AS n_matches FROM c JOIN a
  ON lower(c.name) = lower(a.character_name) AND c.publisher = a.publisher
GROUP BY ALL HAVING count(*) >= 2
