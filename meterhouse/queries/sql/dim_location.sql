SELECT locationid AS location_id, borough, zone_name, service_zone FROM zone_lookup
