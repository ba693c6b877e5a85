SELECT DISTINCT result_id, race_id, driver_id, published_at
FROM race_results r
WHERE published_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM driver_standings s
    WHERE s.race_id = r.race_id AND s.driver_id = r.driver_id
        AND s.published_at BETWEEN r.published_at AND r.published_at + INTERVAL 48 HOURS
)
