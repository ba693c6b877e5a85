SELECT driver_id, driver, list({'year': year, 'points': points, 'wins': wins} ORDER BY year) AS seasons
FROM driver_finals
GROUP BY ALL
