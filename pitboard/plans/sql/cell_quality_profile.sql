WITH cells (table_name, column_name, texts) AS (
    SELECT 'race_results', 'points', list(points) FROM race_results
    UNION ALL SELECT 'race_results', 'position', list(position) FROM race_results
    UNION ALL SELECT 'driver_standings', 'points', list(points) FROM driver_standings
    UNION ALL SELECT 'driver_standings', 'wins', list(wins) FROM driver_standings
    UNION ALL SELECT 'constructor_standings', 'points', list(points) FROM constructor_standings
    UNION ALL SELECT 'constructor_standings', 'position', list(position) FROM constructor_standings
),
classes AS (
    SELECT *, CASE
        WHEN cell IS NULL THEN 'null' WHEN contains(cell, '\N') THEN 'marker'
        WHEN value IS NOT NULL THEN 'number' ELSE 'junk'
    END AS class
    FROM (SELECT table_name, column_name, unnest(texts) AS cell FROM cells) LEFT JOIN numbers USING (cell)
)
SELECT
    table_name, column_name,
    count(*) FILTER (class = 'null') AS null_cells, count(*) FILTER (class = 'marker') AS marker_cells,
    count(*) FILTER (class = 'number') AS number_cells, count(*) FILTER (class = 'junk') AS junk_cells,
    min(value) AS min_value, max(value) AS max_value, sum(value) AS sum_value
FROM (SELECT table_name, column_name FROM cells) LEFT JOIN classes USING (table_name, column_name)
GROUP BY ALL
