SELECT location_id, borough, zone FROM stored_locations FULL JOIN seen_locations USING (location_id)
