-- Geolocation city and state values that differ from their lower-case form.
SELECT location_id, 'city' AS column_name, city AS value FROM geo_points WHERE city <> lower(city)
UNION ALL SELECT location_id, 'state', state FROM geo_points WHERE state <> lower(state)
