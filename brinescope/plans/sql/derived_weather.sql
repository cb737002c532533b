-- Dew point (Magnus form), rain intensity from accumulation and duration, and a UV index from
-- solar radiation, per decoded weather record.
WITH a AS (
  SELECT weather_station, time, air_temp, humidity, rain_accumulation, rain_duration, solar_radiation,
    CASE WHEN humidity > 0 AND air_temp IS NOT NULL
         THEN 17.27 * air_temp / (237.7 + air_temp) + ln(humidity / 100) END AS alpha
  FROM ({parse_weather_obs})
)
SELECT weather_station, time,
  237.7 * alpha / (17.27 - alpha) AS dew_point,
  CASE WHEN rain_duration > 0 AND rain_accumulation IS NOT NULL THEN rain_accumulation / rain_duration ELSE 0.0 END
    AS rain_intensity_derived,
  CASE WHEN solar_radiation IS NOT NULL
       THEN CAST(round_even(least(greatest(solar_radiation / 100, 0.0), 11.0), 0) AS DOUBLE) END AS uv_index
FROM a
