WITH pointers AS (
    SELECT source || '_results' AS table_name, result_id AS row_id, race_id, driver_id, constructor_id, status_id
    FROM filed_results
    UNION ALL BY NAME
    SELECT 'driver_standings' AS table_name, driver_standing_id AS row_id, race_id, driver_id FROM driver_standings
    UNION ALL BY NAME
    SELECT 'constructor_standings' AS table_name, constructor_standing_id AS row_id, race_id, constructor_id
    FROM constructor_standings
    UNION ALL BY NAME
    SELECT 'races' AS table_name, race_id AS row_id, circuit_id FROM races
),
broken (table_name, row_id, column_name, missing_id) AS (
    SELECT table_name, row_id, 'race_id', race_id FROM pointers ANTI JOIN races USING (race_id)
    UNION ALL SELECT table_name, row_id, 'driver_id', driver_id FROM pointers ANTI JOIN drivers USING (driver_id)
    UNION ALL SELECT table_name, row_id, 'circuit_id', circuit_id FROM pointers ANTI JOIN circuits USING (circuit_id)
    UNION ALL
    SELECT table_name, row_id, 'status_id', status_id FROM pointers ANTI JOIN finish_statuses USING (status_id)
    UNION ALL
    SELECT table_name, row_id, 'constructor_id', constructor_id FROM pointers ANTI JOIN teams USING (constructor_id)
)
SELECT table_name, column_name, missing_id, count(*) AS row_count, min(row_id) AS first_row_id
FROM broken
WHERE missing_id IS NOT NULL
GROUP BY ALL
