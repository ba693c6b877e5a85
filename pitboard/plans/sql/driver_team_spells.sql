WITH spells AS (
    SELECT
        driver_id, series_id, constructor_id, min(entry) AS first_entry,
        first(race_id ORDER BY entry) AS first_race_id, last(race_id ORDER BY entry) AS last_race_id,
        count(*) AS entries, sum(points) AS points
    FROM (
        SELECT *, entry - row_number() OVER (PARTITION BY driver_id, series_id, constructor_id ORDER BY entry) AS island
        FROM career_entries
    )
    GROUP BY driver_id, series_id, constructor_id, island
)
SELECT
    driver_id, series_id, (row_number() OVER career)::INT AS spell, constructor_id, first_race_id, last_race_id,
    entries, points, lead(constructor_id) OVER career AS next_constructor_id
FROM spells
WINDOW career AS (PARTITION BY driver_id, series_id ORDER BY first_entry)
