-- Catalogue rows per exact alignment value, NULL included.
SELECT alignment AS value, count(*) AS n_rows FROM character_info GROUP BY 1
