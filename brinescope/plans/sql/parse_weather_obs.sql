-- Weather station records: epoch milliseconds to time, the twelve kept columns,
-- NaN and out-of-range values to NULL, negative rain to zero.
SELECT weather_station, make_timestamp(timestamp_ms * 1000) AS time,
  CASE WHEN (NOT isfinite(barometric_pressure) AND NOT isinf(barometric_pressure)) OR barometric_pressure < 950 OR barometric_pressure > 1050 THEN NULL ELSE barometric_pressure END AS barometric_pressure,
  CASE WHEN NOT isfinite(wind_dir_avg) AND NOT isinf(wind_dir_avg) THEN NULL ELSE wind_dir_avg END AS wind_dir_avg,
  CASE WHEN (NOT isfinite(wind_speed_avg) AND NOT isinf(wind_speed_avg)) OR wind_speed_avg < 0 OR wind_speed_avg > 50 THEN NULL ELSE wind_speed_avg END AS wind_speed_avg,
  CASE WHEN (NOT isfinite(wind_speed_max) AND NOT isinf(wind_speed_max)) OR wind_speed_max < 0 OR wind_speed_max > 50 THEN NULL ELSE wind_speed_max END AS wind_speed_max,
  CASE WHEN (NOT isfinite(air_temp) AND NOT isinf(air_temp)) OR air_temp < -10 OR air_temp > 45 THEN NULL ELSE air_temp END AS air_temp,
  CASE WHEN (NOT isfinite(humidity) AND NOT isinf(humidity)) OR humidity < 0 OR humidity > 100 THEN NULL ELSE humidity END AS humidity,
  CASE WHEN NOT isfinite(rain_accumulation) AND NOT isinf(rain_accumulation) THEN NULL WHEN rain_accumulation < 0 THEN 0.0 ELSE rain_accumulation END AS rain_accumulation,
  CASE WHEN NOT isfinite(rain_duration) AND NOT isinf(rain_duration) THEN NULL ELSE rain_duration END AS rain_duration,
  CASE WHEN NOT isfinite(rain_intensity) AND NOT isinf(rain_intensity) THEN NULL ELSE rain_intensity END AS rain_intensity,
  CASE WHEN NOT isfinite(rain_peak_intensity) AND NOT isinf(rain_peak_intensity) THEN NULL ELSE rain_peak_intensity END AS rain_peak_intensity,
  CASE WHEN NOT isfinite(water_level) AND NOT isinf(water_level) THEN NULL ELSE water_level END AS water_level,
  CASE WHEN (NOT isfinite(solar_radiation) AND NOT isinf(solar_radiation)) OR solar_radiation < 0 OR solar_radiation > 1500 THEN NULL ELSE solar_radiation END AS solar_radiation
FROM weather_obs
