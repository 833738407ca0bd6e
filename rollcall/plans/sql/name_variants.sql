-- DC rows whose name starts with the literal prefix 'Vexmorrow '.
SELECT split_part(name, '(', 1) AS character_name, name, alive, appearances FROM dc_data
WHERE starts_with(name, 'Vexmorrow ')
