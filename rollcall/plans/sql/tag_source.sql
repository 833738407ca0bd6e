-- DC rows with a constant publisher column.
SELECT name, appearances, 'DC Comics' AS publisher FROM dc_data
