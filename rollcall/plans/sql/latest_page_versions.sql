-- The latest scrape of every wiki page.
WITH w AS (SELECT 'DC Comics' AS publisher, * FROM dc_data UNION ALL SELECT 'Marvel Comics', * FROM marvel_data)
SELECT DISTINCT publisher, page_id, name, alive, appearances, extracted_at FROM w
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY publisher, page_id)
