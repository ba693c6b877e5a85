SELECT race_id, rank, driver_id, driver, points, wins FROM race_leaders
