-- Every ability row as its base name and raw list text.
SELECT split_part(name, ' (', 1) AS name, superpowers FROM hero_abilities
