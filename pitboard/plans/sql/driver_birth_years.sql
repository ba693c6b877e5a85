SELECT driver_id, birth_year FROM clean_drivers
