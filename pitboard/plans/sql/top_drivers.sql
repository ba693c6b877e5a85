SELECT rank::INT AS rank, driver_id, driver, points FROM driver_ranking WHERE rank <= 10
