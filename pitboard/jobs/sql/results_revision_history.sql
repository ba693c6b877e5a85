WITH in_force AS (
    SELECT DISTINCT race_id, driver_id, result_id, constructor_id, position, points, published_at
    FROM typed_results
    WHERE source = 'race'
    QUALIFY result_id = max(result_id) OVER (PARTITION BY race_id, driver_id ORDER BY published_at NULLS FIRST)
),
changes AS (
    SELECT * FROM in_force
    QUALIFY (constructor_id, position, points) IS DISTINCT FROM
        lag((constructor_id, position, points)) OVER (PARTITION BY race_id, driver_id ORDER BY result_id)
)
SELECT
    race_id, driver_id, (row_number() OVER versions)::INT AS version, result_id, constructor_id, position, points,
    published_at AS valid_from,
    lead(published_at) OVER versions AS valid_to,
    points - lag(points) OVER versions AS points_change
FROM changes
WINDOW versions AS (PARTITION BY race_id, driver_id ORDER BY result_id)
