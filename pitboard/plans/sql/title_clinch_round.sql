WITH leads AS (
    SELECT
        series_id, year, race_number,
        max(coalesce(total, 0)) FILTER (driver_id = champion_id)
            - coalesce(max(coalesce(total, 0)) FILTER (driver_id != champion_id), 0) AS lead
    FROM season_totals JOIN champions USING (series_id, year)
    GROUP BY ALL
),
remaining AS (
    SELECT *, coalesce(sum(top_points) OVER (
        PARTITION BY series_id, year ORDER BY race_number ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ), 0) AS points_left
    FROM season_races
),
clinched AS (
    SELECT series_id, year, race_id, round, races - race_number AS races_left, lead, points_left
    FROM leads JOIN remaining USING (series_id, year, race_number)
    WHERE lead > points_left
    QUALIFY row_number() OVER (PARTITION BY series_id, year ORDER BY race_number) = 1
)
SELECT series_id, year, champion_id, race_id, round, races_left, lead, points_left
FROM champions LEFT JOIN clinched USING (series_id, year)
