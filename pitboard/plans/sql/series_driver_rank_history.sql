WITH kept AS (
    SELECT * FROM chart_driver_standings
    QUALIFY row_number() OVER (PARTITION BY series_id, year, driver_id, round ORDER BY driver_standing_id) = 1
),
cohort AS (
    SELECT series_id, year, driver_id
    FROM (SELECT * FROM kept QUALIFY round = max(round) OVER (PARTITION BY series_id, year, driver_id))
    QUALIFY row_number() OVER (PARTITION BY series_id, year ORDER BY points DESC, driver_id) <= 10
),
shown AS (
    SELECT series_id, year, axis.round, driver_id, arg_max(points, kept.round) AS points
    FROM kept
    JOIN cohort USING (series_id, year, driver_id)
    JOIN (SELECT DISTINCT series_id, year, round FROM calendar) axis USING (series_id, year)
    WHERE kept.round <= axis.round
    GROUP BY ALL
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY series_id, year, round ORDER BY points DESC, driver_id))::INT AS rank
    FROM shown
)
SELECT
    series_id, year, round, driver_id, rank, points,
    lag(rank) OVER (PARTITION BY series_id, year, driver_id ORDER BY round) - rank AS places_gained
FROM ranked
