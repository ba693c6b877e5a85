SELECT iso3, driver, points FROM country_scorers ORDER BY iso3, rank
