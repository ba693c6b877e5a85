WITH careers AS (SELECT min(year) AS debut_year, list(DISTINCT year) AS years FROM entries GROUP BY driver_id),
followed AS (
    SELECT *, unnest(generate_series(0, (SELECT max(year) FROM entries) - debut_year))::INT AS years_since FROM careers
)
SELECT
    debut_year, years_since, count(*) AS cohort_size,
    count(*) FILTER (list_contains(years, debut_year + years_since)) AS active_drivers,
    active_drivers / cohort_size AS retention
FROM followed
GROUP BY debut_year, years_since
