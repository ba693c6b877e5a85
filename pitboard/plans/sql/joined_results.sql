SELECT
    result_id, race_id, driver_id, year, position, points,
    round, race, driver, nationality, birth_year, constructor, constructor_nat
FROM scoped_results
WHERE source = 'race'
