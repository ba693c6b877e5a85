SELECT
    year, count(*) AS races, list_sort(list(DISTINCT round)) AS rounds,
    year IN (SELECT year FROM recent_years) AS is_recent
FROM calendar
GROUP BY year
