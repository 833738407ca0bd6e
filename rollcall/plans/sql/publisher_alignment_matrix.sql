-- Clean catalogue rows per (publisher, alignment).
WITH c AS (SELECT DISTINCT name, alignment, publisher FROM character_info)
SELECT publisher, alignment, count(*) AS n_characters FROM c GROUP BY ALL
