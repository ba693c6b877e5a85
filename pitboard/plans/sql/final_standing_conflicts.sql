WITH by_round AS (
    SELECT * FROM chart_driver_standings
    QUALIFY row_number() OVER (PARTITION BY year, driver_id ORDER BY round DESC, race_id DESC, driver_standing_id) = 1
)
SELECT
    year, driver_id, by_id.race_id AS id_race_id, by_id.points AS id_points,
    by_round.race_id AS round_race_id, by_round.points AS round_points
FROM driver_finals by_id JOIN by_round USING (year, driver_id)
WHERE by_id.race_id != by_round.race_id
