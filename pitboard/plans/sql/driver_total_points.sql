SELECT driver_id, points FROM driver_ranking
