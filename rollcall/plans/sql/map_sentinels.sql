-- Every ability score as a number: '∞' 10000, '-' 0, integer text its value.
SELECT name, overall_score, CASE WHEN overall_score = '∞' THEN 10000 WHEN overall_score = '-' THEN 0
                                 ELSE CAST(overall_score AS INTEGER) END AS score
FROM hero_abilities
