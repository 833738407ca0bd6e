-- Appearance totals in powers-of-ten buckets per publisher.
WITH a AS (SELECT publisher, split_part(name, ' (', 1) AS character_name, CAST(sum(appearances) AS BIGINT) AS appearances
      FROM (SELECT 'DC Comics' AS publisher, name, appearances FROM dc_data
            UNION ALL SELECT 'Marvel Comics', name, appearances FROM marvel_data) GROUP BY ALL)
SELECT publisher, CAST(CASE WHEN appearances >= 1 THEN length(CAST(appearances AS VARCHAR)) - 1
                            WHEN appearances < 1 THEN -1 END AS INTEGER) AS bucket,
       count(*) AS n_names
FROM a GROUP BY ALL
