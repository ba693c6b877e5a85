SELECT *, year IN (SELECT year FROM map_results WHERE published_at >= TIMESTAMPTZ '2023-07-01 00:00:00+00') AS refreshed
FROM country_metrics
WHERE year IS NOT NULL
