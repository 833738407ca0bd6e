WITH scrapes AS (
  SELECT 0 AS batch, 'DC Comics' AS publisher, page_id, extracted_at, name, align, alive, appearances FROM dc_data
  UNION SELECT 1, 'DC Comics', page_id, extracted_at, name, align, alive, appearances FROM dc_drop
  UNION SELECT 0, 'Marvel Comics', page_id, extracted_at, name, align, alive, appearances FROM marvel_data
  UNION SELECT 1, 'Marvel Comics', page_id, extracted_at, name, align, alive, appearances FROM marvel_drop
), placed AS (
  SELECT *, {'a': name, 'b': align, 'c': alive, 'd': appearances} AS state FROM scrapes
  QUALIFY row_number() OVER (PARTITION BY publisher, page_id, extracted_at ORDER BY batch DESC) = 1
), starts AS (
  SELECT * FROM placed
  QUALIFY lag(state) OVER (PARTITION BY publisher, page_id ORDER BY extracted_at) IS DISTINCT FROM state
)
SELECT publisher, page_id, name, align, alive, appearances, extracted_at AS valid_from,
  lead(extracted_at) OVER (PARTITION BY publisher, page_id ORDER BY extracted_at) AS valid_to
FROM starts
