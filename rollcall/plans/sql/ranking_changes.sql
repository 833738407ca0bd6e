WITH clean AS (
  SELECT DISTINCT name, publisher, CASE alignment WHEN 'bad' THEN 'villains' ELSE 'heroes' END AS list
  FROM character_info WHERE alignment IN ('bad', 'good')
), rows AS (
  SELECT true AS old, 'DC Comics' AS publisher, name, appearances FROM dc_data
  UNION ALL SELECT true, 'Marvel Comics', name, appearances FROM marvel_data
  UNION ALL SELECT false, 'DC Comics', name, appearances FROM dc_drop
  UNION ALL SELECT false, 'Marvel Comics', name, appearances FROM marvel_drop
), totals AS (
  SELECT 'before' AS side, publisher, split_part(name, ' (', 1) AS base, sum(appearances) AS n FROM rows WHERE old GROUP BY ALL
  UNION ALL
  SELECT 'after', publisher, split_part(name, ' (', 1), sum(appearances) FROM rows GROUP BY ALL
), ranked AS (
  SELECT side, list, publisher, name, n::BIGINT AS n,
    (row_number() OVER (PARTITION BY side, list, publisher ORDER BY n DESC NULLS LAST, name))::INT AS position
  FROM clean c JOIN totals t USING (publisher) WHERE lower(c.name) = lower(t.base)
)
SELECT list, publisher, name,
  min(position) FILTER (side = 'before') AS position_before, min(position) FILTER (side = 'after') AS position_after,
  max(n) FILTER (side = 'before') AS appearances_before, max(n) FILTER (side = 'after') AS appearances_after
FROM ranked WHERE position <= 10 GROUP BY list, publisher, name
