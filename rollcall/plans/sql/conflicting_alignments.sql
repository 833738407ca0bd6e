-- Names listed with two or more distinct non-NULL alignments.
SELECT name, count(DISTINCT alignment) AS n_alignments FROM character_info
WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT alignment) >= 2
