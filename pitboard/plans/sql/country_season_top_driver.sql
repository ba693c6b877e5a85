SELECT *
FROM (SELECT year, iso3, driver, sum(points) AS points FROM map_results WHERE driver IS NOT NULL GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY year, iso3 ORDER BY points DESC, driver) = 1
