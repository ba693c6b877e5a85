SELECT
    r.iso3 AS driver_iso3, team.iso3 AS team_iso3, count(*) AS result_rows,
    count(DISTINCT driver_id) AS drivers, count(DISTINCT constructor_id) AS teams, sum(points) AS points,
    count(*) / sum(count(*)) OVER (PARTITION BY r.iso3) AS share
FROM map_results r JOIN country_codes team ON team.nationality = r.constructor_nat
GROUP BY r.iso3, team.iso3
