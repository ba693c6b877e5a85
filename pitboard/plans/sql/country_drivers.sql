SELECT year, iso3, count(DISTINCT driver_id) AS drivers FROM map_results GROUP BY ALL
