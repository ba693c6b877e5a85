SELECT kind, name, count(*) AS id_count, list(id ORDER BY id) AS ids,
    count(DISTINCT nationality) FILTER (NOT contains(nationality, '\N')) AS nationalities
FROM (
    SELECT 'driver' AS kind, driver AS name, driver_id AS id, nationality FROM clean_drivers
    UNION ALL SELECT 'constructor', name, constructor_id, nationality FROM constructors
)
WHERE name IS NOT NULL
GROUP BY kind, name
HAVING count(*) > 1
