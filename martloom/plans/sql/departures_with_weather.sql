-- with: build_transit_departures, place_weather
SELECT d.*, w.place_id IS NOT NULL AS has_weather, high, rain, wind, precipitation_category
FROM build_transit_departures AS d
LEFT JOIN transit_sites AS s ON d.site_id = s.site_id
LEFT JOIN place_weather AS w ON s.place_id = w.place_id AND forecast_date = scheduled::DATE
