SELECT race_id, driver_id, result_id, constructor_id, position, points, published_at
FROM current_results
WHERE source = 'race'
