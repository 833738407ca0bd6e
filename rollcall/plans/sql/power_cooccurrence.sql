-- Pairs of different powers in the same ability row, with the number of rows holding both.
WITH r AS (SELECT row_number() OVER () AS rid, superpowers FROM hero_abilities),
m AS (SELECT DISTINCT rid, replace(substr(e, 2, length(e) - 2), '''', '') AS p
      FROM (SELECT rid, unnest(regexp_extract_all(superpowers, '''[^'']*''|"[^"]*"', 0)) AS e FROM r))
SELECT a.p AS power_a, b.p AS power_b, count(*) AS n_rows FROM m a JOIN m b ON a.rid = b.rid AND a.p < b.p
GROUP BY ALL
