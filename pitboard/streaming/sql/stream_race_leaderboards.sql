SELECT
    race_id, (row_number() OVER (PARTITION BY race_id ORDER BY points DESC, driver_standing_id))::INT AS rank,
    driver_id, points, wins
FROM (
    SELECT * FROM chart_driver_standings
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY driver_standing_id DESC) = 1
)
QUALIFY rank <= 10
