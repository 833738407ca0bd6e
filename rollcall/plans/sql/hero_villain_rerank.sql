-- The ten most-appearing heroes and villains, ranked together by mean score.
WITH c AS (SELECT DISTINCT name, alignment, publisher FROM character_info), a AS (SELECT publisher, split_part(name, ' (', 1) AS character_name, CAST(sum(appearances) AS BIGINT) AS appearances
      FROM (SELECT 'DC Comics' AS publisher, name, appearances FROM dc_data
            UNION ALL SELECT 'Marvel Comics', name, appearances FROM marvel_data) GROUP BY ALL), s AS (SELECT split_part(name, ' (', 1) AS name,
             avg(CASE WHEN overall_score = '∞' THEN 10000 WHEN overall_score = '-' THEN 0
                      ELSE CAST(overall_score AS INTEGER) END) AS overall_score
      FROM hero_abilities GROUP BY 1),
mt AS (SELECT c.name, c.publisher, c.alignment, a.appearances FROM c JOIN a
       ON lower(c.name) = lower(a.character_name) AND c.publisher = a.publisher),
k AS (SELECT * FROM mt WHERE alignment = 'good'
      QUALIFY row_number() OVER (ORDER BY appearances DESC NULLS LAST, name, publisher) <= 10
      UNION ALL
      SELECT * FROM mt WHERE alignment = 'bad'
      QUALIFY row_number() OVER (ORDER BY appearances DESC NULLS LAST, name, publisher) <= 10)
SELECT k.name, k.publisher, k.alignment, k.appearances, s.overall_score,
       CAST(row_number() OVER (ORDER BY s.overall_score DESC NULLS LAST, k.appearances DESC NULLS LAST,
                               k.name, k.publisher, k.alignment) AS INTEGER) AS score_rank
FROM k LEFT JOIN s ON k.name = s.name
