-- Ability rows whose score is none of integer text, '∞', '-' or NULL.
SELECT name, overall_score FROM hero_abilities
WHERE overall_score IS NOT NULL AND overall_score NOT IN ('∞', '-')
  AND NOT (regexp_full_match(overall_score, '[+-]?[0-9]+') AND TRY_CAST(overall_score AS INTEGER) IS NOT NULL)
