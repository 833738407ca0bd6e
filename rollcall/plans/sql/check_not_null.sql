-- Clean catalogue rows whose name is NULL.
SELECT DISTINCT name, alignment, publisher FROM character_info WHERE name IS NULL
