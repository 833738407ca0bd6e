-- Integer value of every ability score that is not a sentinel.
SELECT name, overall_score, CAST(overall_score AS INTEGER) AS score FROM hero_abilities
WHERE overall_score NOT IN ('∞', '-')
