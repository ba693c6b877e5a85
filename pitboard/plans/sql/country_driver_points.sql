SELECT *, points / nullif(sum(points) OVER (PARTITION BY iso3), 0) AS share FROM country_scorers
