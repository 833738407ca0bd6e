-- Ability rows whose list text is not a well-formed list of quoted powers.
SELECT name, superpowers FROM hero_abilities
WHERE superpowers IS NOT NULL
  AND NOT regexp_full_match(superpowers, '\[((''[^'']*''|"[^"]*")(, (''[^'']*''|"[^"]*"))*)?\]')
