SELECT driver_standing_id, race_id, year, driver_id, driver, birth_year, points, wins FROM chart_driver_standings
