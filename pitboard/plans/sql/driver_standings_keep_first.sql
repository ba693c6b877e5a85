WITH kept AS (
    SELECT * FROM typed_driver_standings
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY driver_standing_id) = 1
)
SELECT
    race_id, driver_id, kept.driver_standing_id, kept.points, kept.wins,
    count(*) - 1 AS dropped_rows,
    bool_or(filed.points != kept.points OR filed.wins != kept.wins) AS conflicting
FROM kept JOIN typed_driver_standings filed USING (race_id, driver_id)
GROUP BY ALL
