SELECT * FROM clean_drivers
