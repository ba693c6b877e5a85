SELECT driver_standing_id, points, wins FROM typed_driver_standings
