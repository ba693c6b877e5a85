SELECT result_id, race_id, driver_id, year, position, points, driver, constructor FROM chart_results WHERE position <= 3
