WITH stops AS (
    SELECT series_id, year, round, race_id, radians(lat) AS lat, radians(lng) AS lng
    FROM all_races JOIN circuits c USING (circuit_id)
    WHERE c.lat BETWEEN -90 AND 90 AND c.lng BETWEEN -180 AND 180
),
legs AS (
    SELECT
        race_id, true AS is_stop,
        sin((lat - lag(lat) OVER tour) / 2) ^ 2
            + cos(lat) * cos(lag(lat) OVER tour) * sin((lng - lag(lng) OVER tour) / 2) ^ 2 AS haversine
    FROM stops
    WINDOW tour AS (PARTITION BY series_id, year ORDER BY round, race_id)
)
SELECT series_id, year, count(is_stop) AS stops, count(*) - count(is_stop) AS skipped, sum(km) AS total_km,
    max(km) AS longest_km
FROM (
    SELECT *, 2 * 6371 * asin(sqrt(least(coalesce(haversine, 0), 1))) AS km
    FROM all_races LEFT JOIN legs USING (race_id)
)
GROUP BY ALL
