WITH pauses AS (
    SELECT
        *,
        epoch_us(published_at) - lag(epoch_us(published_at)) OVER (PARTITION BY race_id ORDER BY published_at) AS pause
    FROM (SELECT DISTINCT * FROM typed_results WHERE source = 'race' AND published_at IS NOT NULL)
)
SELECT
    race_id, min(published_at) AS first_at, max(published_at) AS last_at, count(*) AS result_rows, sum(points) AS points
FROM (
    SELECT *, count(*) FILTER (pause > 30 * 60e6) OVER (PARTITION BY race_id ORDER BY published_at) AS burst FROM pauses
)
GROUP BY race_id, burst
