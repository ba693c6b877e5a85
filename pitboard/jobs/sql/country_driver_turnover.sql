WITH seasons AS (
    SELECT iso3, year, lag(year) OVER (PARTITION BY iso3, driver_id ORDER BY year) AS last_seen
    FROM (SELECT DISTINCT iso3, year, driver_id FROM map_results)
)
SELECT
    iso3, year, count(*) AS drivers,
    count(*) FILTER (last_seen IS NULL) AS newcomers,
    count(*) FILTER (last_seen = year - 1) AS retained,
    count(*) FILTER (last_seen < year - 1) AS returned,
    (sum(newcomers) OVER (PARTITION BY iso3 ORDER BY year))::BIGINT AS drivers_so_far
FROM seasons
GROUP BY iso3, year
