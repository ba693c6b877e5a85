WITH cells (table_name, row_id, column_name, cell) AS (
    SELECT 'race_results', result_id, unnest(['points', 'position']), unnest([points, position]) FROM race_results
    UNION ALL
    SELECT 'driver_standings', driver_standing_id, unnest(['points', 'wins']), unnest([points, wins])
    FROM driver_standings
    UNION ALL
    SELECT 'constructor_standings', constructor_standing_id, unnest(['points', 'position']), unnest([points, position])
    FROM constructor_standings
)
SELECT * FROM cells LEFT JOIN numbers USING (cell)
