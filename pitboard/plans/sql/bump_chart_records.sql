SELECT year::VARCHAR AS year, constructor, round, rank, points FROM bump_rows
