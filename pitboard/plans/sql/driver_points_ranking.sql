SELECT * FROM driver_ranking
