WITH published AS (
    SELECT * FROM typed_driver_standings JOIN all_races USING (race_id)
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY driver_standing_id DESC) = 1
),
scored AS (SELECT * FROM current_results JOIN all_races USING (race_id)),
seen AS (
    SELECT series_id, year, round, race_id, driver_id FROM published
    UNION SELECT series_id, year, round, race_id, driver_id FROM scored
),
wanted AS (
    SELECT DISTINCT race.*, seen.driver_id
    FROM (SELECT DISTINCT series_id, year, round, race_id FROM seen) race
    JOIN seen USING (series_id, year)
    WHERE (seen.round, seen.race_id) <= (race.round, race.race_id)
),
based AS (
    SELECT w.*, p.round AS base_round, p.race_id AS base_race_id, p.points, p.wins
    FROM wanted w
    LEFT JOIN published p ON p.series_id = w.series_id AND p.year = w.year AND p.driver_id = w.driver_id
        AND (p.round, p.race_id) <= (w.round, w.race_id)
    QUALIFY row_number() OVER (PARTITION BY w.race_id, w.driver_id ORDER BY p.round DESC, p.race_id DESC) = 1
)
SELECT
    b.series_id, b.year, b.round, b.race_id, b.driver_id,
    coalesce(max(b.points), 0) + coalesce(sum(s.points), 0) AS points,
    coalesce(max(b.wins), 0) + count(*) FILTER (s.source = 'race' AND s.position = 1) AS wins,
    base_race_id IS DISTINCT FROM b.race_id AS rebuilt,
    base_race_id
FROM based b
LEFT JOIN scored s ON s.series_id = b.series_id AND s.year = b.year AND s.driver_id = b.driver_id
    AND (s.round, s.race_id) <= (b.round, b.race_id)
    AND (base_race_id IS NULL OR (s.round, s.race_id) > (base_round, base_race_id))
GROUP BY ALL
