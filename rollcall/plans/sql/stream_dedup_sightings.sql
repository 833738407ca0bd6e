-- Each distinct scraped wiki row once.
SELECT DISTINCT publisher, page_id, name, alive, appearances, extracted_at
FROM (SELECT 'DC Comics' AS publisher, * FROM dc_data UNION ALL SELECT 'Marvel Comics', * FROM marvel_data)
