-- DC rows whose name matches 'Vexmorrow%'.
SELECT name, alive, appearances FROM dc_data WHERE name LIKE 'Vexmorrow%'
