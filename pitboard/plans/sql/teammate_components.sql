WITH RECURSIVE labels (driver_id, component_id) USING KEY (driver_id) AS (
    SELECT DISTINCT driver_id, driver_id FROM entries
    UNION ALL
    SELECT link.teammate_id, min(offer.component_id)
    FROM labels offer
    JOIN teammate_links link USING (driver_id)
    JOIN recurring.labels known ON known.driver_id = link.teammate_id
    WHERE offer.component_id < known.component_id
    GROUP BY link.teammate_id
)
SELECT
    driver_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size,
    (SELECT count(*) FROM teammate_links link WHERE link.driver_id = labels.driver_id) AS teammates
FROM labels
