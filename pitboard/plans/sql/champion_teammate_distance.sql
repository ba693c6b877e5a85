WITH RECURSIVE reached (driver_id, hops, champion_id) USING KEY (driver_id) AS (
    SELECT DISTINCT champion_id, 0, champion_id FROM champions
    UNION ALL
    SELECT teammate_id, min(hops) + 1, min(champion_id)
    FROM reached JOIN teammate_links USING (driver_id)
    WHERE teammate_id NOT IN (SELECT driver_id FROM recurring.reached)
    GROUP BY teammate_id
)
SELECT * FROM (SELECT DISTINCT driver_id FROM entries) LEFT JOIN reached USING (driver_id)
