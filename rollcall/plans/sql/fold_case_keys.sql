-- Every Marvel name beside its lower-cased base name.
SELECT name, lower(split_part(name, ' (', 1)) AS name_key FROM marvel_data
