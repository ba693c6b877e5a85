SELECT iso3, if(year IS NULL, 'total', 'season') AS grain, year, points, wins, drivers, podiums FROM country_metrics
