-- Every DC name beside its base name.
SELECT name, split_part(name, ' (', 1) AS character_name FROM dc_data
