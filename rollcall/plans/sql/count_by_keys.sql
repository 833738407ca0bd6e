-- Wiki rows per publisher and alive status.
SELECT publisher, alive, count(*) AS count
FROM (SELECT 'DC Comics' AS publisher, alive FROM dc_data UNION ALL SELECT 'Marvel Comics', alive FROM marvel_data)
GROUP BY ALL
