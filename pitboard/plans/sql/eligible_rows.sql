SELECT 'race_results' AS table_name, result_id AS row_id, driver_id, year, birth_year FROM chart_results
UNION ALL
SELECT 'driver_standings', driver_standing_id, driver_id, year, birth_year FROM chart_driver_standings
