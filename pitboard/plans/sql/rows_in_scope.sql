SELECT *
FROM (
    SELECT 'race_results' AS table_name, result_id AS row_id, race_id FROM race_results
    UNION ALL SELECT 'driver_standings', driver_standing_id, race_id FROM driver_standings
    UNION ALL SELECT 'constructor_standings', constructor_standing_id, race_id FROM constructor_standings
)
SEMI JOIN calendar USING (race_id)
