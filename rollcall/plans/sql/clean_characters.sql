-- Distinct (name, alignment, publisher) of the catalogue, NULLs equal, ordered by name.
SELECT DISTINCT name, alignment, publisher FROM character_info
ORDER BY name NULLS LAST, alignment NULLS LAST, publisher NULLS LAST
