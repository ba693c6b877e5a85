SELECT driver_id, driver FROM clean_drivers
