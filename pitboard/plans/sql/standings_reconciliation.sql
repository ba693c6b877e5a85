WITH published AS (
    SELECT * FROM typed_driver_standings JOIN all_races USING (race_id)
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY driver_standing_id DESC) = 1
),
compared AS (
    SELECT
        s.race_id, s.driver_id, s.series_id, s.year,
        s.points AS published_points, coalesce(sum(r.points), 0) AS computed_points,
        s.wins AS published_wins, count(*) FILTER (r.source = 'race' AND r.position = 1) AS computed_wins
    FROM published s
    LEFT JOIN (SELECT * FROM current_results JOIN all_races USING (race_id)) r
        ON r.driver_id = s.driver_id AND r.series_id = s.series_id AND r.year = s.year
        AND (r.round < s.round OR (r.round = s.round AND r.race_id <= s.race_id))
    GROUP BY ALL
)
SELECT * FROM compared
WHERE abs(published_points - computed_points) > 0.001 OR abs(published_wins - computed_wins) > 0.001
