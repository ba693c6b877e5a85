SELECT DISTINCT year, round FROM calendar
