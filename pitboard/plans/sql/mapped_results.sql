SELECT result_id, race_id, driver_id, year, position, points, iso3 FROM map_results
