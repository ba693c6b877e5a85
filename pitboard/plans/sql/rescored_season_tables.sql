WITH totals AS (
    SELECT
        series_id, year, driver_id, points,
        [len(list_filter(positions, lambda p: p = place)) FOR place IN range(1, 11)] AS countback,
        list_dot_product(countback, [25, 18, 15, 12, 10, 8, 6, 4, 2, 1])::BIGINT AS new_points
    FROM (
        SELECT series_id, year, driver_id, sum(points) AS points, list(position) AS positions FROM entries GROUP BY ALL
    )
)
SELECT
    series_id, year, driver_id, points, new_points,
    (rank() OVER (PARTITION BY series_id, year ORDER BY points DESC))::INT AS rank,
    (rank() OVER (PARTITION BY series_id, year ORDER BY new_points DESC, countback DESC))::INT AS new_rank
FROM totals
