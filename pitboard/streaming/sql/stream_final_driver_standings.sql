SELECT year, driver_id, race_id, driver_standing_id, points, wins FROM driver_finals
