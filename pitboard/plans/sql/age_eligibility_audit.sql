SELECT
    year,
    count(*) AS rows_before,
    count(*) FILTER (of_age) AS rows_after,
    count(*) FILTER (birth_year IS NULL) AS unknown_age_rows,
    count(DISTINCT driver_id) FILTER (NOT of_age) AS drivers_removed,
    count(*) FILTER (NOT of_age AND position = 1) AS wins_removed
FROM scoped_results
WHERE source = 'race'
GROUP BY ROLLUP (year)
