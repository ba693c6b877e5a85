SELECT
    driver_id, e.race_id, series_id,
    (count(*) FILTER (e.entry - past.entry < 5))::INT AS window_entries,
    avg(past.points) FILTER (e.entry - past.entry < 5) AS mean_points,
    avg(past.position) FILTER (e.entry - past.entry < 5) AS mean_position,
    min(e.entry - past.entry) FILTER (past.position = 1) AS entries_since_win
FROM career_entries e JOIN career_entries past USING (driver_id, series_id)
WHERE past.entry <= e.entry
GROUP BY ALL
