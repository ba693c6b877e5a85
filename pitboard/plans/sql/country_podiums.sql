SELECT year, iso3, count(*) AS podiums FROM map_results WHERE position <= 3 GROUP BY ALL
