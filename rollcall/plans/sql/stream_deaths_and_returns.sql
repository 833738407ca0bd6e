-- Scrapes whose status differs from that of the page's scrape before.
WITH scrapes AS (
  SELECT 0 AS batch, 'DC Comics' AS publisher, page_id, extracted_at, alive, name FROM dc_data
  UNION SELECT 1, 'DC Comics', page_id, extracted_at, alive, name FROM dc_drop
  UNION SELECT 0, 'Marvel Comics', page_id, extracted_at, alive, name FROM marvel_data
  UNION SELECT 1, 'Marvel Comics', page_id, extracted_at, alive, name FROM marvel_drop
), placed AS (
  SELECT * FROM scrapes QUALIFY row_number() OVER (PARTITION BY publisher, page_id, extracted_at ORDER BY batch DESC) = 1
), seen AS (
  SELECT *, lag(alive) OVER (PARTITION BY publisher, page_id ORDER BY extracted_at) AS alive_before FROM placed WHERE alive IS NOT NULL
)
SELECT publisher, page_id, extracted_at AS changed_at, name, alive_before, alive FROM seen WHERE alive != alive_before
