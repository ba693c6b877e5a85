WITH counted AS (
    SELECT
        *, count(*) OVER (PARTITION BY result_id) AS copies,
        max(result_id) OVER (PARTITION BY race_id, driver_id) AS latest_id
    FROM race_results
),
checked AS (
    SELECT DISTINCT
        result_id, race_id, driver_id, copies,
        list_filter([
            CASE WHEN race_id NOT IN (SELECT race_id FROM races) THEN 'unknown_race' END,
            CASE WHEN driver_id NOT IN (SELECT driver_id FROM drivers) THEN 'unknown_driver' END,
            CASE WHEN constructor_id NOT IN (SELECT constructor_id FROM constructors) THEN 'unknown_constructor' END,
            CASE WHEN year - birth_year < 18 THEN 'under_age' END,
            CASE WHEN (position = '\N' OR (place.value >= 1 AND place.value % 1 = 0)) IS NOT TRUE
                THEN 'bad_position' END,
            CASE WHEN points IS DISTINCT FROM '\N' AND score.value IS NULL THEN 'bad_points' END,
            CASE WHEN copies > 1 THEN 'repeated' END,
            CASE WHEN latest_id > result_id THEN 'superseded' END
        ], lambda reason: reason IS NOT NULL) AS reasons
    FROM counted
    LEFT JOIN all_races USING (race_id)
    LEFT JOIN clean_drivers USING (driver_id)
    LEFT JOIN numbers place ON place.cell = position
    LEFT JOIN numbers score ON score.cell = points
)
SELECT * FROM checked WHERE len(reasons) > 0
