SELECT
    driver_id, driver, min(year) AS first_year, max(year) AS last_year,
    count(DISTINCT year) AS seasons, count(DISTINCT constructor_id) AS teams, count(*) AS entries,
    count(*) FILTER (position = 1) AS wins, count(*) FILTER (position <= 3) AS podiums,
    count(*) FILTER (grid = 1) AS poles, count(*) FILTER (position IS NULL) AS unclassified,
    sum(points) AS points, median(position) AS median_position
FROM entries LEFT JOIN clean_drivers USING (driver_id)
GROUP BY driver_id, driver
