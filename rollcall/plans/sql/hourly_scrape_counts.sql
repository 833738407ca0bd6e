-- Rows and appearances per publisher and UTC scrape hour.
SELECT publisher, CAST(date_trunc('hour', CAST(extracted_at AS TIMESTAMP)) AS TIMESTAMP) AS window_start,
       count(*) AS n_rows, CAST(sum(appearances) AS BIGINT) AS appearances
FROM (SELECT 'DC Comics' AS publisher, extracted_at, appearances FROM dc_data
      UNION ALL SELECT 'Marvel Comics', extracted_at, appearances FROM marvel_data)
GROUP BY ALL
