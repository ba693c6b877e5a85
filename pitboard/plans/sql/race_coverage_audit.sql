WITH counted AS (
    SELECT
        race_id, series_id, year, round,
        (SELECT count(*) FROM race_results f WHERE f.race_id = c.race_id) AS race_results,
        (SELECT count(*) FROM driver_standings f WHERE f.race_id = c.race_id) AS driver_standings,
        (SELECT count(*) FROM constructor_standings f WHERE f.race_id = c.race_id) AS constructor_standings
    FROM calendar c
)
SELECT * FROM counted WHERE 0 IN (race_results, driver_standings, constructor_standings)
