-- Pages and appearances of the latest scrapes, by every subset of four columns.
WITH w AS (SELECT 'DC Comics' AS publisher, * FROM dc_data UNION ALL SELECT 'Marvel Comics', * FROM marvel_data),
latest AS (
  SELECT DISTINCT publisher, page_id, align, alive, year, appearances FROM w
  QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY publisher, page_id)
)
SELECT concat_ws(',', CASE WHEN grouping(publisher) = 0 THEN 'publisher' END, CASE WHEN grouping(align) = 0 THEN 'align' END,
    CASE WHEN grouping(alive) = 0 THEN 'alive' END, CASE WHEN grouping(year) = 0 THEN 'year' END) AS grouped_by,
  publisher, align, alive, year, count(*) AS n_pages, CAST(sum(appearances) AS BIGINT) AS appearances
FROM latest GROUP BY CUBE (publisher, align, alive, year)
