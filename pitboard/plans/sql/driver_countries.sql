SELECT driver_id, nationality, iso3 FROM clean_drivers
