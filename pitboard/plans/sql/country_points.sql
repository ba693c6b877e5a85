SELECT year, iso3, points FROM country_metrics WHERE year IS NOT NULL
