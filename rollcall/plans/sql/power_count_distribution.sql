-- Ability rows per number of list elements.
SELECT CAST(CASE WHEN superpowers IS NOT NULL
                 THEN length(regexp_extract_all(superpowers, '''[^'']*''|"[^"]*"', 0)) END AS INTEGER) AS n_powers,
       count(*) AS n_rows
FROM hero_abilities GROUP BY 1
