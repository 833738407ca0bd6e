-- Wiki rows and appearances per publisher and alive status.
SELECT publisher, alive, count(*) AS n_rows, CAST(sum(appearances) AS BIGINT) AS appearances
FROM (SELECT 'DC Comics' AS publisher, alive, appearances FROM dc_data
      UNION ALL SELECT 'Marvel Comics', alive, appearances FROM marvel_data)
GROUP BY ALL
