SELECT DISTINCT result_id, race_id, year, driver_id, driver, constructor_id, constructor, position, points, published_at
FROM chart_results
