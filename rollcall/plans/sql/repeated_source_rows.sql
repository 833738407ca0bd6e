-- Wiki rows identical in every column that occur at least twice.
WITH w AS (SELECT *, 'DC Comics' AS publisher FROM dc_data UNION ALL SELECT *, 'Marvel Comics' FROM marvel_data),
g AS (SELECT publisher, page_id, name, urlslug, identity, align, eye, hair, sex, gsm, alive, appearances,
             first_appearance, year, extracted_at, count(*) AS copies FROM w GROUP BY ALL)
SELECT publisher, page_id, name, extracted_at, copies FROM g WHERE copies >= 2
