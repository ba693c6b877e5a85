SELECT year, iso3, count(*) AS wins FROM map_results WHERE position = 1 GROUP BY ALL
