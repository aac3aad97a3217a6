-- The zone lookup as stored.
SELECT location_id, borough, zone, service_zone FROM zones
