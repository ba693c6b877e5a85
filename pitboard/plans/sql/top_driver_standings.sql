SELECT driver_standing_id, race_id, year, driver_id, points, wins
FROM chart_driver_standings
WHERE driver_id IN (SELECT driver_id FROM driver_ranking WHERE rank <= 10)
