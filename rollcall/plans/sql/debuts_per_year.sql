WITH rows AS (
  SELECT 'DC Comics' AS publisher, page_id, extracted_at, year, sex FROM dc_data
  UNION SELECT 'Marvel Comics', page_id, extracted_at, year, sex FROM marvel_data
), pages AS (
  SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY publisher, page_id ORDER BY extracted_at DESC) = 1
), counts AS (
  SELECT publisher, year, sex, count(*) AS n_pages FROM pages GROUP BY ALL
)
SELECT publisher, year, sex, n_pages,
  n_pages / sum(n_pages) OVER (PARTITION BY publisher, year) AS share,
  CASE WHEN year IS NOT NULL THEN (
    SELECT sum(b.n_pages)::BIGINT FROM counts b
    WHERE b.publisher = a.publisher AND b.sex IS NOT DISTINCT FROM a.sex AND b.year <= a.year) END AS running_total
FROM counts a
