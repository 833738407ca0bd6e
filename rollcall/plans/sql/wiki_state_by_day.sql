-- For every day, each page's latest scrape up to its end.
WITH scrapes AS (
  SELECT 0 AS batch, 'DC Comics' AS publisher, page_id, extracted_at, alive, appearances FROM dc_data
  UNION SELECT 1, 'DC Comics', page_id, extracted_at, alive, appearances FROM dc_drop
  UNION SELECT 0, 'Marvel Comics', page_id, extracted_at, alive, appearances FROM marvel_data
  UNION SELECT 1, 'Marvel Comics', page_id, extracted_at, alive, appearances FROM marvel_drop
), placed AS (
  SELECT *, CAST(extracted_at AS DATE) AS scraped_on, lead(extracted_at) OVER (PARTITION BY publisher, page_id ORDER BY extracted_at) AS next
  FROM (SELECT * FROM scrapes QUALIFY row_number() OVER (PARTITION BY publisher, page_id, extracted_at ORDER BY batch DESC) = 1)
), days AS (
  SELECT publisher, CAST(unnest(generate_series(min(scraped_on), max(scraped_on), INTERVAL 1 DAY)) AS DATE) AS day FROM placed GROUP BY publisher
)
SELECT d.publisher, d.day, count(*) AS n_pages, count(*) FILTER (alive = 'Living Characters') AS n_living,
  count(*) FILTER (alive = 'Deceased Characters') AS n_deceased, CAST(sum(appearances) AS BIGINT) AS appearances
FROM days d JOIN placed p ON p.publisher = d.publisher AND scraped_on <= day AND (next IS NULL OR CAST(next AS DATE) > day)
GROUP BY d.publisher, d.day
