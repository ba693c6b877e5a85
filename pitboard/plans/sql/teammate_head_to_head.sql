SELECT
    a.year, constructor_id, a.driver_id AS driver_id_a, b.driver_id AS driver_id_b, count(*) AS races,
    count(*) FILTER (a.position IS NOT NULL AND (b.position IS NULL OR b.position > a.position)) AS a_ahead,
    count(*) FILTER (b.position IS NOT NULL AND (a.position IS NULL OR a.position > b.position)) AS b_ahead,
    sum(a.points) AS a_points, sum(b.points) AS b_points
FROM entries a JOIN entries b USING (race_id, constructor_id)
WHERE a.driver_id < b.driver_id
GROUP BY ALL
