-- Gapless hourly grid per weather station: maximum wind gust and peak rain
-- intensity, summed rain (0 in an hour without any), mean of the other columns.
WITH p AS ({parse_weather_obs}),
bounds AS (
  SELECT weather_station, min(date_trunc('hour', time)) AS lo, max(date_trunc('hour', time)) AS hi
  FROM p GROUP BY weather_station
),
grid AS (SELECT weather_station, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM bounds),
agg AS (
  SELECT weather_station, date_trunc('hour', time) AS hour,
    avg(barometric_pressure) AS barometric_pressure,
    avg(wind_dir_avg) AS wind_dir_avg,
    avg(wind_speed_avg) AS wind_speed_avg,
    max(wind_speed_max) AS wind_speed_max,
    avg(air_temp) AS air_temp,
    avg(humidity) AS humidity,
    coalesce(sum(rain_accumulation), 0.0) AS rain_accumulation,
    avg(rain_intensity) AS rain_intensity,
    max(rain_peak_intensity) AS rain_peak_intensity,
    avg(water_level) AS water_level,
    avg(solar_radiation) AS solar_radiation
  FROM p GROUP BY weather_station, date_trunc('hour', time)
)
SELECT g.weather_station, g.hour,
  a.barometric_pressure,
  a.wind_dir_avg,
  a.wind_speed_avg,
  a.wind_speed_max,
  a.air_temp,
  a.humidity,
  coalesce(a.rain_accumulation, 0.0) AS rain_accumulation,
  a.rain_intensity,
  a.rain_peak_intensity,
  a.water_level,
  a.solar_radiation
FROM grid g LEFT JOIN agg a ON a.weather_station = g.weather_station AND a.hour = g.hour
