-- Mean mapped score per base name: '∞' 10000, '-' 0, integer text its value, NULL skipped.
SELECT split_part(name, ' (', 1) AS name,
       avg(CASE WHEN overall_score = '∞' THEN 10000 WHEN overall_score = '-' THEN 0
                ELSE CAST(overall_score AS INTEGER) END) AS overall_score
FROM hero_abilities GROUP BY 1
