WITH best AS (
    SELECT circuit_id, race_id, race_date, driver_id, ms AS lap_ms
    FROM entries JOIN durations ON cell = fastest_lap_time
    WHERE ms > 0 AND race_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY ms, driver_id) = 1
),
records AS (
    SELECT * FROM best
    WHERE NOT EXISTS (
        SELECT 1 FROM best earlier
        WHERE earlier.circuit_id = best.circuit_id AND earlier.lap_ms <= best.lap_ms
            AND (earlier.race_date, earlier.race_id) < (best.race_date, best.race_id)
    )
)
SELECT
    circuit_id, name AS circuit, race_id, race_date, driver_id, lap_ms,
    lag(lap_ms) OVER (PARTITION BY circuit_id ORDER BY race_date, race_id) - lap_ms AS improvement_ms
FROM records LEFT JOIN circuits USING (circuit_id)
