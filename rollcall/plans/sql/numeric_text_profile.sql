-- Non-numeric score tokens with counts, and one NULL-token row for the numeric values.
WITH s AS (SELECT overall_score AS v,
                  regexp_full_match(overall_score, '[+-]?[0-9]+') AND TRY_CAST(overall_score AS INTEGER) IS NOT NULL AS num
           FROM hero_abilities WHERE overall_score IS NOT NULL)
SELECT CASE WHEN NOT num THEN v END AS token, count(*) AS n_rows,
       max(CASE WHEN num THEN CAST(v AS INTEGER) END) AS max_value
FROM s GROUP BY 1
