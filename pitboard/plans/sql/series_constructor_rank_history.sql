WITH kept AS (
    SELECT * FROM chart_team_standings
    QUALIFY row_number() OVER (PARTITION BY series_id, year, constructor_id, round ORDER BY constructor_standing_id) = 1
),
finals AS (SELECT * FROM kept QUALIFY round = max(round) OVER (PARTITION BY series_id, year, constructor_id)),
cohort AS (
    SELECT series_id, year, constructor_id
    FROM (SELECT *, count(position) OVER (PARTITION BY series_id, year) AS positions FROM finals)
    QUALIFY row_number() OVER (
        PARTITION BY series_id, year
        ORDER BY position NULLS LAST, if(positions > 0, 0, points) DESC, constructor_standing_id
    ) <= 10
),
shown AS (
    SELECT series_id, year, axis.round, constructor_id, constructor, kept.round AS source_round, position, points
    FROM kept
    JOIN cohort USING (series_id, year, constructor_id)
    JOIN (SELECT DISTINCT series_id, year, round FROM calendar) axis USING (series_id, year)
    WHERE kept.round <= axis.round
    QUALIFY kept.round = max(kept.round) OVER (PARTITION BY series_id, year, axis.round, constructor_id)
)
SELECT
    series_id, year, round,
    (row_number() OVER (
        PARTITION BY series_id, year, round ORDER BY position NULLS LAST, points DESC, source_round DESC, constructor_id
    ))::INT AS rank,
    constructor_id, constructor, points
FROM shown
QUALIFY constructor IS NOT NULL
