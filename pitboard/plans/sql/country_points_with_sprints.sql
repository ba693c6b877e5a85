SELECT
    year, iso3,
    coalesce(sum(points) FILTER (source = 'race'), 0) AS race_points,
    coalesce(sum(points) FILTER (source = 'sprint'), 0) AS sprint_points,
    round_even(sum(points::VARCHAR::DECIMAL(38, 15))::DOUBLE, 1) AS total_points,
    count(*) FILTER (source = 'sprint' AND position = 1) AS sprint_wins,
    count(DISTINCT driver_id) AS drivers
FROM scoped_results
WHERE of_age AND iso3 IS NOT NULL
GROUP BY year, iso3
