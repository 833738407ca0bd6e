WITH wiki AS (
  SELECT 'DC Comics' AS publisher, page_id, extracted_at, name, align, sex, eye, hair FROM dc_data
  UNION SELECT 'Marvel Comics', page_id, extracted_at, name, align, sex, eye, hair FROM marvel_data
), records AS (
  SELECT publisher, name, alignment, gender AS sex, eye_color AS eye, hair_color AS hair, 1 AS c, 0 AS p FROM character_info
  UNION ALL
  SELECT publisher, name, align, sex, eye, hair, 0, 1 FROM wiki
  QUALIFY row_number() OVER (PARTITION BY publisher, page_id ORDER BY extracted_at DESC) = 1
), keyed AS (
  SELECT *, lower(split_part(name, ' (', 1)) AS name_key, row_number() OVER () AS id
  FROM records WHERE name IS NOT NULL AND publisher IS NOT NULL
), given AS (
  SELECT publisher, name_key, what, regexp_replace(lower(said), ' (characters|eyes|hair)$', '') AS said
  FROM (UNPIVOT keyed ON alignment, sex, eye, hair INTO NAME what VALUE said)
), chosen AS (
  SELECT publisher, name_key, what, said FROM given WHERE said NOT IN ('-', 'na') GROUP BY publisher, name_key, what, said
  QUALIFY row_number() OVER (PARTITION BY publisher, name_key, what ORDER BY count(*) DESC, said) = 1
), counts AS (
  SELECT publisher, name_key, sum(c)::BIGINT AS n_catalogue, sum(p)::BIGINT AS n_pages FROM keyed GROUP BY ALL
)
SELECT publisher, name_key,
  max(said) FILTER (what = 'alignment') AS alignment, max(said) FILTER (what = 'sex') AS sex,
  max(said) FILTER (what = 'eye') AS eye, max(said) FILTER (what = 'hair') AS hair,
  any_value(n_catalogue) AS n_catalogue, any_value(n_pages) AS n_pages
FROM counts LEFT JOIN chosen USING (publisher, name_key) GROUP BY publisher, name_key
