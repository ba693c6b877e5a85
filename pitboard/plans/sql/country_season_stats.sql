SELECT * FROM country_metrics WHERE year IS NOT NULL
