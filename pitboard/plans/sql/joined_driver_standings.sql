SELECT driver_standing_id, race_id, driver_id, year, driver, birth_year, points, wins FROM scoped_driver_standings
