SELECT year, driver_id, driver, race_id, points, wins FROM driver_finals
