WITH formats (dob_format, shape) AS (
    VALUES
        ('yyyy-MM-dd', '\d{4}-\d\d-\d\d'),
        ('yyyy/MM/dd', '\d{4}/\d\d/\d\d'),
        ('dd/MM/yyyy', '\d\d/\d\d/\d{4}')
),
dates AS (
    SELECT driver_id, dob_format, try_strptime(dob, ['%Y-%m-%d', '%d/%m/%Y', '%Y/%m/%d'])::DATE AS birth_date
    FROM drivers JOIN formats ON regexp_full_match(dob, shape)
    WHERE year(birth_date) >= 1
),
too_young AS (
    SELECT driver_id, count(*) FILTER (is_result) AS results, count(*) FILTER (NOT is_result) AS standings
    FROM (
        SELECT race_id, driver_id, true AS is_result FROM race_results
        UNION ALL SELECT race_id, driver_id, false FROM driver_standings
    )
    JOIN calendar USING (race_id)
    JOIN dates USING (driver_id)
    WHERE year - year(birth_date) < 18
    GROUP BY driver_id
)
SELECT
    driver_id, dob_format, birth_date,
    coalesce(results, 0) AS under_age_results,
    coalesce(standings, 0) AS under_age_standings,
    results IS NOT NULL AND dob_format != 'yyyy-MM-dd' AS slipped_through
FROM drivers LEFT JOIN dates USING (driver_id) LEFT JOIN too_young USING (driver_id)
