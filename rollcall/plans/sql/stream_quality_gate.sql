-- Admitted catalogue rows: distinct (name, alignment, publisher) with a name.
SELECT DISTINCT name, alignment, publisher FROM character_info WHERE name IS NOT NULL
