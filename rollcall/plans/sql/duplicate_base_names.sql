-- DC base names (split on a bare parenthesis) carried by two or more rows.
SELECT split_part(name, '(', 1) AS character_name, count(*) AS n_rows FROM dc_data GROUP BY 1 HAVING count(*) >= 2
