SELECT * EXCLUDE (year) FROM country_metrics WHERE year IS NULL
