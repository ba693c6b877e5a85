SELECT * FROM bump_rows
