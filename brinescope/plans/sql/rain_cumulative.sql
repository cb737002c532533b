-- Rain summed over the last 24, 48 and 168 hourly rows per weather station (NULL when all are missing).
SELECT weather_station, hour,
  CASE WHEN count(rain_accumulation) OVER w24 > 0 THEN sum(rain_accumulation) OVER w24 END AS rain_cumulative_24h,
  CASE WHEN count(rain_accumulation) OVER w48 > 0 THEN sum(rain_accumulation) OVER w48 END AS rain_cumulative_48h,
  CASE WHEN count(rain_accumulation) OVER w168 > 0 THEN sum(rain_accumulation) OVER w168 END AS rain_cumulative_168h
FROM ({hourly_weather})
WINDOW w24 AS (PARTITION BY weather_station ORDER BY hour ROWS BETWEEN 23 PRECEDING AND CURRENT ROW),
       w48 AS (PARTITION BY weather_station ORDER BY hour ROWS BETWEEN 47 PRECEDING AND CURRENT ROW),
       w168 AS (PARTITION BY weather_station ORDER BY hour ROWS BETWEEN 167 PRECEDING AND CURRENT ROW)
