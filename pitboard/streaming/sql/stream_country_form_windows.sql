WITH windowed AS (
    SELECT *, date_trunc('week', published_at AT TIME ZONE 'UTC')::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM (SELECT DISTINCT * FROM typed_results WHERE source = 'race' AND published_at IS NOT NULL)
    JOIN clean_drivers USING (driver_id)
    WHERE iso3 IS NOT NULL
)
SELECT window_start, iso3, count(*) AS result_rows, sum(points) AS points, count(*) FILTER (position = 1) AS wins
FROM windowed
GROUP BY ALL
