WITH podiums AS (
    SELECT
        race_id, count(*) FILTER (position = 1) AS winners,
        list({'position': position, 'driver_id': driver_id, 'driver': driver} ORDER BY position, result_id) AS podium
    FROM chart_results
    WHERE position <= 3
    GROUP BY race_id
)
SELECT race_id, year, round, coalesce(winners, 0)::INT AS winners, coalesce(podium, []) AS podium
FROM calendar LEFT JOIN podiums USING (race_id)
