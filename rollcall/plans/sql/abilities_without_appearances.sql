-- Ability base names that no appearance total matches on lower-cased name.
WITH a AS (SELECT publisher, split_part(name, ' (', 1) AS character_name, CAST(sum(appearances) AS BIGINT) AS appearances
      FROM (SELECT 'DC Comics' AS publisher, name, appearances FROM dc_data
            UNION ALL SELECT 'Marvel Comics', name, appearances FROM marvel_data) GROUP BY ALL)
SELECT split_part(name, ' (', 1) AS name, count(*) AS n_rows FROM hero_abilities
WHERE lower(split_part(name, ' (', 1)) NOT IN (SELECT lower(character_name) FROM a WHERE character_name IS NOT NULL)
GROUP BY 1
