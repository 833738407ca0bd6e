-- NULL count of every column of the four sources: the row count minus the column's
-- non-NULL count. Sentinel text such as 'NA' or '-' is a value, not a NULL.
WITH
character_info_counts AS (SELECT count(*) AS __rows, count(COLUMNS(*)) FROM character_info),
dc_data_counts AS (SELECT count(*) AS __rows, count(COLUMNS(*)) FROM dc_data),
marvel_data_counts AS (SELECT count(*) AS __rows, count(COLUMNS(*)) FROM marvel_data),
hero_abilities_counts AS (SELECT count(*) AS __rows, count(COLUMNS(*)) FROM hero_abilities)
SELECT 'character_info' AS source, column_name, __rows AS n_rows, __rows - n_present AS n_null
FROM (UNPIVOT character_info_counts ON COLUMNS(* EXCLUDE (__rows)) INTO NAME column_name VALUE n_present)
UNION ALL
SELECT 'dc_data', column_name, __rows, __rows - n_present
FROM (UNPIVOT dc_data_counts ON COLUMNS(* EXCLUDE (__rows)) INTO NAME column_name VALUE n_present)
UNION ALL
SELECT 'marvel_data', column_name, __rows, __rows - n_present
FROM (UNPIVOT marvel_data_counts ON COLUMNS(* EXCLUDE (__rows)) INTO NAME column_name VALUE n_present)
UNION ALL
SELECT 'hero_abilities', column_name, __rows, __rows - n_present
FROM (UNPIVOT hero_abilities_counts ON COLUMNS(* EXCLUDE (__rows)) INTO NAME column_name VALUE n_present)
