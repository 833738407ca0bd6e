-- Catalogue rows whose alignment is exactly 'bad'.
SELECT name, alignment, publisher FROM character_info WHERE alignment = 'bad'
