-- Summed appearances per publisher and case-sensitive base name (text before the first ' (').
SELECT publisher, split_part(name, ' (', 1) AS character_name, CAST(sum(appearances) AS BIGINT) AS appearances
FROM (SELECT 'DC Comics' AS publisher, name, appearances FROM dc_data
      UNION ALL SELECT 'Marvel Comics', name, appearances FROM marvel_data)
GROUP BY ALL
