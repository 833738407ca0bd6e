-- Distinct (base name, publisher) pairs over both wikis.
SELECT split_part(name, ' (', 1) AS character_name, 'DC Comics' AS publisher FROM dc_data
UNION SELECT split_part(name, ' (', 1), 'Marvel Comics' FROM marvel_data
