-- Every ability row's list text with all apostrophes removed.
SELECT name, replace(superpowers, '''', '') AS superpowers
FROM hero_abilities
