WITH filled AS (
    SELECT iso3, year, coalesce(sum(points), 0) AS points
    FROM (SELECT iso3, unnest((SELECT list(DISTINCT year) FROM calendar)) AS year FROM map_results GROUP BY iso3)
    LEFT JOIN map_results USING (iso3, year)
    GROUP BY ALL
)
SELECT
    *,
    (rank() OVER (PARTITION BY year ORDER BY points DESC))::INT AS rank,
    points - lag(points) OVER (PARTITION BY iso3 ORDER BY year) AS points_change,
    sum(points) OVER (PARTITION BY iso3 ORDER BY year) AS running_points
FROM filled
