-- Mean of the previous, current and next hourly air temperature per weather station.
SELECT weather_station, hour,
  avg(air_temp) OVER (PARTITION BY weather_station ORDER BY hour ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS air_temp_smooth
FROM ({hourly_weather})
