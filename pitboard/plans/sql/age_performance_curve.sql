SELECT
    year - birth_year AS age, count(*) AS entries, count(DISTINCT driver_id) AS drivers,
    avg(points) AS mean_points, stddev_samp(points) AS stddev_points,
    count(*) FILTER (position = 1) / count(*) AS win_rate,
    count(*) FILTER (position <= 3) / count(*) AS podium_rate,
    count(*) FILTER (position IS NULL) / count(*) AS unclassified_rate
FROM entries LEFT JOIN clean_drivers USING (driver_id)
GROUP BY age
