SELECT location_id, NULL::VARCHAR AS borough, NULL::VARCHAR AS zone FROM seen_locations
