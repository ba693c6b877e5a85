SELECT iso3, driver, points FROM country_scorers WHERE rank = 1
