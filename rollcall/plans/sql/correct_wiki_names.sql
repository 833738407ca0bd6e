-- Appearances per name before and after replacing names that stand for exactly one catalogue name.
WITH w AS (
  SELECT publisher, lower(split_part(name, ' (', 1)) AS name_key, appearances FROM (
    SELECT 'DC Comics' AS publisher, name, appearances FROM dc_data UNION ALL SELECT 'DC Comics', name, appearances FROM dc_drop
    UNION ALL SELECT 'Marvel Comics', name, appearances FROM marvel_data UNION ALL SELECT 'Marvel Comics', name, appearances FROM marvel_drop)
), held AS (
  SELECT publisher, lower(wiki_name) AS name_key, lower(catalogue_name) AS candidate FROM name_labels
  WHERE wiki_name IS NOT NULL AND catalogue_name IS NOT NULL
  GROUP BY ALL HAVING count(*) FILTER (same_character) > count(*) FILTER (NOT same_character)
), corrections AS (SELECT publisher, name_key, min(candidate) AS new_key FROM held GROUP BY ALL HAVING count(*) = 1),
moved AS (SELECT w.*, coalesce(new_key, name_key) AS new_key FROM w LEFT JOIN corrections USING (publisher, name_key)),
old AS (SELECT publisher, name_key, sum(appearances) AS a FROM moved GROUP BY ALL),
new AS (SELECT publisher, new_key AS name_key, sum(appearances) AS a, count(*) FILTER (new_key != moved.name_key) AS n FROM moved GROUP BY ALL)
SELECT publisher, name_key, CAST(old.a AS BIGINT) AS appearances_before, CAST(new.a AS BIGINT) AS appearances, coalesce(n, 0) AS n_corrected
FROM old FULL JOIN new USING (publisher, name_key)
