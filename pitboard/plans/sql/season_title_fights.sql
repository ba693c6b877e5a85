WITH leaders AS (
    SELECT
        series_id, year, driver_id AS leader_id,
        lag(driver_id) OVER (PARTITION BY series_id, year ORDER BY race_number) AS previous_id
    FROM season_tables
    WHERE place = 1
),
runners_up AS (
    SELECT series_id, year, driver_id AS runner_up_id, total FROM season_tables WHERE race_number = races AND place = 2
)
SELECT
    series_id, year, count(*) AS races, champion_id, champion_points, runner_up_id, champion_points - total AS margin,
    count(*) FILTER (leader_id != previous_id) AS lead_changes,
    count(*) FILTER (leader_id = champion_id) AS races_led
FROM leaders JOIN champions USING (series_id, year) LEFT JOIN runners_up USING (series_id, year)
GROUP BY ALL
