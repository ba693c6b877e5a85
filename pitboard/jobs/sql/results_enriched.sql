SELECT
    result_id, race_id, year, round, race, driver_id, driver, nationality, birth_year,
    constructor_id, constructor, constructor_nat, position, points
FROM chart_results
