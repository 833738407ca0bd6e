-- Catalogue rows before and after removing repeated (name, alignment, publisher).
SELECT (SELECT count(*) FROM character_info) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT name, alignment, publisher FROM character_info)) AS n_distinct
