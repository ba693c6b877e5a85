SELECT year FROM recent_years ORDER BY year
