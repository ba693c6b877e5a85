WITH causes AS (
    SELECT year, constructor_id, status_id AS top_status_id
    FROM entries
    WHERE position_text = 'R'
    GROUP BY year, constructor_id, status_id
    QUALIFY row_number() OVER (PARTITION BY year, constructor_id ORDER BY count(*) DESC, status_id) = 1
)
SELECT
    year, constructor_id, count(*) AS entries, count(*) FILTER (position_text = 'R') AS retirements,
    count(*) FILTER (position_text = 'R') / count(*) AS retirement_rate,
    sum(coalesce(laps, 0))::BIGINT AS laps, top_status_id, s.status AS top_status
FROM entries
LEFT JOIN causes USING (year, constructor_id)
LEFT JOIN finish_statuses s ON s.status_id = top_status_id
GROUP BY ALL
