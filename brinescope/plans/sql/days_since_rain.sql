-- Days (hourly rows / 24) since the latest hour with more than 10 mm of rain, per weather station.
WITH p AS (
  SELECT weather_station, hour, rain_accumulation,
    row_number() OVER (PARTITION BY weather_station ORDER BY hour) AS pos
  FROM ({hourly_weather})
)
SELECT weather_station, hour,
  (pos - coalesce(max(CASE WHEN rain_accumulation > 10 THEN pos END) OVER (PARTITION BY weather_station ORDER BY hour
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)) / 24.0 AS days_since_significant_rain
FROM p
