-- Repeated DC base names that agree or disagree on the alive status.
SELECT d <= 1 AS is_consistent, count(*) AS n_names
FROM (SELECT split_part(name, '(', 1) AS k, count(DISTINCT alive) AS d FROM dc_data GROUP BY 1 HAVING count(*) >= 2)
GROUP BY 1
