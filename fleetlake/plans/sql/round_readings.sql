-- Temperature, precipitation and wind rounded to one decimal.
SELECT tick_id, round(temperature_celsius, 1) AS temperature_celsius,
       round(precipitation_mm, 1) AS precipitation_mm, round(wind_speed_kmh, 1) AS wind_speed_kmh
FROM journey_ticks
