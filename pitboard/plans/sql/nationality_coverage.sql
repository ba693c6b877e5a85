SELECT
    nationality, iso3, count(*) AS result_rows, count(DISTINCT driver_id) AS drivers, sum(points) AS points,
    count(*) / (SELECT count(*) FROM chart_results) AS row_share
FROM chart_results
GROUP BY nationality, iso3
