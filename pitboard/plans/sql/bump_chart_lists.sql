SELECT
    year,
    coalesce(
        list({'constructor': constructor, 'round': round, 'rank': rank, 'points': points} ORDER BY round, rank)
            FILTER (rank IS NOT NULL),
        []
    ) AS records
FROM (SELECT DISTINCT year FROM calendar) LEFT JOIN bump_rows USING (year)
GROUP BY year
