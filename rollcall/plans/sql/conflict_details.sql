-- Distinct catalogue entries behind each conflicting name.
SELECT DISTINCT name, alignment, publisher FROM character_info
WHERE name IN (SELECT name FROM character_info WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT alignment) >= 2)
ORDER BY name, alignment NULLS LAST, publisher NULLS LAST
