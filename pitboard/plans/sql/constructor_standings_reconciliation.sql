WITH published AS (
    SELECT * FROM typed_team_standings JOIN all_races USING (race_id)
    QUALIFY row_number() OVER (PARTITION BY race_id, constructor_id ORDER BY constructor_standing_id DESC) = 1
)
SELECT
    s.race_id, s.constructor_id, s.series_id, s.year,
    s.points AS published_points, coalesce(sum(r.points), 0) AS computed_points
FROM published s
LEFT JOIN (SELECT * FROM current_results JOIN all_races USING (race_id)) r
    ON r.constructor_id = s.constructor_id AND r.series_id = s.series_id AND r.year = s.year
    AND (r.round < s.round OR (r.round = s.round AND r.race_id <= s.race_id))
GROUP BY ALL
HAVING abs(published_points - computed_points) > 0.001
