WITH timed AS (
    SELECT
        source, result_id, race_id, driver_id,
        coalesce(own.ms, min(own.ms) OVER (PARTITION BY source, race_id) + gap.ms) AS implied_ms,
        stated.value AS stated_ms
    FROM current_results r
    LEFT JOIN durations own ON own.cell = r.time
    LEFT JOIN durations gap ON '+' || gap.cell = r.time
    LEFT JOIN numbers stated ON stated.cell = r.milliseconds
)
SELECT * FROM timed WHERE implied_ms != stated_ms
