SELECT * REPLACE (
    if(contains(position, '\N'), NULL, position) AS position,
    if(contains(position_text, '\N'), NULL, position_text) AS position_text,
    if(contains(points, '\N'), NULL, points) AS points,
    if(contains(time, '\N'), NULL, time) AS time,
    if(contains(milliseconds, '\N'), NULL, milliseconds) AS milliseconds,
    if(contains(fastest_lap, '\N'), NULL, fastest_lap) AS fastest_lap,
    if(contains(fastest_lap_time, '\N'), NULL, fastest_lap_time) AS fastest_lap_time
)
FROM race_results
