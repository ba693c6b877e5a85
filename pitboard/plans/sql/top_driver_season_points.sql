SELECT r.rank::INT AS rank, driver_id, r.driver, f.year, f.points
FROM driver_ranking r JOIN driver_finals f USING (driver_id)
WHERE r.rank <= 10
