-- Views that the statements in the sql folders share, in DuckDB's dialect. They state the rules in
-- the plainest way, without regard for scale, and tests compare the reports with them.
WITH country_codes (nationality, iso3) AS (
    VALUES
        ('American', 'USA'), ('American-Italian', 'USA'), ('Argentine', 'ARG'), ('Australian', 'AUS'),
        ('Austrian', 'AUT'), ('Belgian', 'BEL'), ('Brazilian', 'BRA'), ('British', 'GBR'),
        ('Canadian', 'CAN'), ('Chilean', 'CHL'), ('Chinese', 'CHN'), ('Colombian', 'COL'),
        ('Czech', 'CZE'), ('Danish', 'DNK'), ('Dutch', 'NLD'), ('East German', 'DEU'),
        ('Finnish', 'FIN'), ('French', 'FRA'), ('German', 'DEU'), ('Hungarian', 'HUN'),
        ('Indian', 'IND'), ('Indonesian', 'IDN'), ('Irish', 'IRL'), ('Italian', 'ITA'),
        ('Japanese', 'JPN'), ('Korean', 'KOR'), ('Liechtensteiner', 'LIE'), ('Malaysian', 'MYS'),
        ('Mexican', 'MEX'), ('Monegasque', 'MCO'), ('New Zealander', 'NZL'), ('Polish', 'POL'),
        ('Portuguese', 'PRT'), ('Rhodesian', 'ZWE'), ('Russian', 'RUS'), ('Singaporean', 'SGP'),
        ('South African', 'ZAF'), ('Spanish', 'ESP'), ('Swedish', 'SWE'), ('Swiss', 'CHE'),
        ('Thai', 'THA'), ('Uruguayan', 'URY'), ('Venezuelan', 'VEN'), ('Zimbabwean', 'ZWE')
),

filed_results AS (
    SELECT 'race' AS source, * FROM race_results
    UNION ALL BY NAME
    SELECT 'sprint' AS source, * FROM sprint_results
),

-- Every spelling in the data that is a number, and every one that is a duration.
numbers AS (
    SELECT cell, try_cast(cell AS DOUBLE) AS value
    FROM (
        SELECT unnest([position, points, milliseconds]) AS cell FROM filed_results
        UNION SELECT unnest([points, wins]) FROM driver_standings
        UNION SELECT unnest([points, position]) FROM constructor_standings
    )
    WHERE regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') AND isfinite(value)
),
durations AS (
    SELECT
        cell,
        try_cast(fields[-1] AS BIGINT) + 1000 * try_cast(fields[-2] AS BIGINT)
            + 60000 * coalesce(try_cast(fields[-3] AS BIGINT), 0)
            + 3600000 * coalesce(try_cast(fields[-4] AS BIGINT), 0) AS ms
    FROM (
        SELECT DISTINCT cell, regexp_split_to_array(cell, '[:.]') AS fields
        FROM (SELECT unnest([time, time[2:], fastest_lap_time]) AS cell FROM filed_results)
    )
    WHERE regexp_full_match(cell, '[0-9][0-9]?(:[0-5][0-9])?(:[0-5][0-9])?\.[0-9]{3}')
),

clean_drivers AS (
    SELECT
        driver_id, forename, surname, forename || ' ' || surname AS driver,
        birth_date, year(birth_date)::INT AS birth_year, nationality, iso3
    FROM (
        SELECT
            driver_id,
            if(contains(forename, '\N'), NULL, forename) AS forename,
            if(contains(surname, '\N'), NULL, surname) AS surname,
            if(contains(nationality, '\N'), NULL, nationality) AS nationality,
            if(regexp_full_match(dob, '\d{4}-\d\d-\d\d') AND dob >= '0001', try_cast(dob AS DATE), NULL) AS birth_date
        FROM drivers
    )
    LEFT JOIN country_codes USING (nationality)
),
teams AS (SELECT constructor_id, name AS constructor, nationality AS constructor_nat FROM constructors),
all_races AS (SELECT race_id, series_id, year, round, circuit_id, name AS race, race_date FROM races),
calendar AS (SELECT * FROM all_races WHERE year BETWEEN 2000 AND 2024),
recent_years AS (SELECT DISTINCT year FROM calendar ORDER BY year DESC LIMIT 5),

typed_results AS (
    SELECT r.* REPLACE (place.value AS position, coalesce(score.value, 0) AS points)
    FROM filed_results r
    LEFT JOIN numbers place ON place.cell = r.position
    LEFT JOIN numbers score ON score.cell = r.points
),
typed_driver_standings AS (
    SELECT s.* REPLACE (coalesce(score.value, 0) AS points, coalesce(won.value, 0) AS wins)
    FROM driver_standings s
    LEFT JOIN numbers score ON score.cell = s.points
    LEFT JOIN numbers won ON won.cell = s.wins
),
typed_team_standings AS (
    SELECT s.* REPLACE (coalesce(score.value, 0) AS points, place.value AS position)
    FROM constructor_standings s
    LEFT JOIN numbers score ON score.cell = s.points
    LEFT JOIN numbers place ON place.cell = s.position
),

-- The rows behind the charts.
scoped_results AS (
    SELECT *, birth_year IS NULL OR year - birth_year >= 18 AS of_age
    FROM typed_results
    JOIN calendar USING (race_id)
    LEFT JOIN clean_drivers USING (driver_id)
    LEFT JOIN teams USING (constructor_id)
),
chart_results AS (SELECT * FROM scoped_results WHERE source = 'race' AND of_age),
map_results AS (SELECT * FROM chart_results WHERE iso3 IS NOT NULL),
scoped_driver_standings AS (
    SELECT * FROM typed_driver_standings JOIN calendar USING (race_id) LEFT JOIN clean_drivers USING (driver_id)
),
chart_driver_standings AS (SELECT * FROM scoped_driver_standings WHERE birth_year IS NULL OR year - birth_year >= 18),
chart_team_standings AS (
    SELECT * FROM typed_team_standings JOIN calendar USING (race_id) LEFT JOIN teams USING (constructor_id)
),

driver_finals AS (
    SELECT * FROM chart_driver_standings
    QUALIFY row_number() OVER (PARTITION BY year, driver_id ORDER BY race_id DESC, driver_standing_id) = 1
),
driver_ranking AS (
    SELECT
        row_number() OVER (ORDER BY sum(points) DESC, driver_id) AS rank,
        driver_id, driver, count(*)::INT AS seasons, sum(points) AS points
    FROM driver_finals
    GROUP BY driver_id, driver
),
race_leaders AS (
    SELECT *, (row_number() OVER (PARTITION BY race_id ORDER BY points DESC, driver_standing_id))::INT AS rank
    FROM chart_driver_standings
    QUALIFY rank <= 10
),
team_wins AS (
    SELECT constructor, year, count(*) AS wins
    FROM chart_results
    WHERE position = 1 AND constructor IS NOT NULL
    GROUP BY ALL
),
team_ranking AS (
    SELECT
        (row_number() OVER (ORDER BY sum(wins) DESC, constructor))::INT AS rank,
        constructor, sum(wins)::BIGINT AS wins
    FROM team_wins
    GROUP BY constructor
),
country_metrics AS (
    SELECT
        year, iso3, round_even(sum(points::VARCHAR::DECIMAL(38, 15))::DOUBLE, 1) AS points,
        count(*) FILTER (position = 1) AS wins,
        count(DISTINCT driver_id) AS drivers,
        count(*) FILTER (position <= 3) AS podiums
    FROM map_results
    GROUP BY GROUPING SETS ((iso3, year), (iso3))
),
country_scorers AS (
    SELECT
        iso3, driver, sum(points) AS points,
        row_number() OVER (PARTITION BY iso3 ORDER BY sum(points) DESC, driver) AS rank
    FROM map_results
    WHERE driver IS NOT NULL
    GROUP BY iso3, driver
),

-- The bump chart of all series pooled.
team_rounds AS (
    SELECT year, constructor_id, round, constructor_standing_id, position, points
    FROM chart_team_standings
    QUALIFY row_number() OVER (PARTITION BY year, constructor_id, round ORDER BY constructor_standing_id) = 1
),
team_finals AS (
    SELECT *, (row_number() OVER (
        PARTITION BY year ORDER BY position NULLS LAST, if(by_position, 0, points) DESC, constructor_standing_id
    ))::INT AS place
    FROM (
        SELECT *, bool_or(position IS NOT NULL) OVER (PARTITION BY year) AS by_position
        FROM (SELECT * FROM team_rounds QUALIFY round = max(round) OVER (PARTITION BY year, constructor_id))
    )
),
team_snapshots AS (
    SELECT axis.year, axis.round, constructor_id, s.round AS source_round, position, points
    FROM (SELECT DISTINCT year, round FROM calendar) axis
    JOIN team_rounds s ON s.year = axis.year AND s.round <= axis.round
    QUALIFY s.round = max(s.round) OVER (PARTITION BY axis.year, axis.round, constructor_id)
),
cohort_ranks AS (
    SELECT *, (row_number() OVER (
        PARTITION BY year, round ORDER BY position NULLS LAST, points DESC, source_round DESC, constructor_id
    ))::INT AS rank
    FROM team_snapshots
    SEMI JOIN (SELECT year, constructor_id FROM team_finals WHERE place <= 10) USING (year, constructor_id)
),
bump_rows AS (
    SELECT year, round, rank, constructor_id, constructor, points
    FROM cohort_ranks JOIN teams USING (constructor_id)
    WHERE constructor IS NOT NULL
),

-- The rows behind the sporting analyses.
current_results AS (
    SELECT * FROM typed_results
    QUALIFY row_number() OVER (PARTITION BY source, race_id, driver_id ORDER BY result_id DESC) = 1
),
entries AS (SELECT * FROM current_results JOIN all_races USING (race_id) WHERE source = 'race'),
career_entries AS (
    SELECT *, row_number() OVER (PARTITION BY driver_id, series_id ORDER BY year, round, race_id) AS entry FROM entries
),
teammate_links AS (
    SELECT DISTINCT a.driver_id, b.driver_id AS teammate_id
    FROM entries a JOIN entries b USING (race_id, constructor_id)
    WHERE a.driver_id != b.driver_id
),
season_races AS (
    SELECT
        series_id, year, round, race_id, max(points) AS top_points,
        row_number() OVER (PARTITION BY series_id, year ORDER BY round, race_id) AS race_number,
        count(*) OVER (PARTITION BY series_id, year) AS races
    FROM entries
    GROUP BY series_id, year, round, race_id
),
-- Every driver's total after every race of their season; null until they have entered.
season_totals AS (
    SELECT
        series_id, year, race_number, races, driver_id,
        sum(points) OVER (PARTITION BY series_id, year, driver_id ORDER BY race_number) AS total
    FROM season_races
    JOIN (SELECT DISTINCT series_id, year, driver_id FROM entries) USING (series_id, year)
    LEFT JOIN (SELECT race_id, driver_id, points FROM entries) USING (race_id, driver_id)
),
season_tables AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, year, race_number ORDER BY total DESC, driver_id) AS place
    FROM season_totals
    WHERE total IS NOT NULL
),
champions AS (
    SELECT series_id, year, driver_id AS champion_id, total AS champion_points
    FROM season_tables
    WHERE race_number = races AND place = 1
)
