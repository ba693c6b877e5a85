SELECT *, round_even(exact_points, 1) AS points
FROM (SELECT year, iso3, sum(points::VARCHAR::DECIMAL(38, 15))::DOUBLE AS exact_points FROM map_results GROUP BY ALL)
