WITH podiums AS (
    SELECT *, entry - row_number() OVER (PARTITION BY driver_id, series_id ORDER BY entry) AS island
    FROM (SELECT *, count(*) OVER (PARTITION BY driver_id, series_id) AS career_length FROM career_entries)
    WHERE position <= 3
)
SELECT
    driver_id, series_id,
    first(race_id ORDER BY entry) AS first_race_id, last(race_id ORDER BY entry) AS last_race_id,
    count(*) AS podiums, count(*) FILTER (position = 1) AS wins, bool_or(entry = career_length) AS ongoing
FROM podiums
GROUP BY driver_id, series_id, island
HAVING count(*) >= 3
