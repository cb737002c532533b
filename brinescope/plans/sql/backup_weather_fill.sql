-- Reef stations: gapless hourly water means and the primary and backup weather stations' hourly
-- grids, each trimmed to the overlap period; water full-joined with primary weather, then the
-- backup fills the primary's gaps in air temperature, humidity, pressure, wind speed and rain.
WITH st AS (SELECT station_id, weather_station, backup_weather_station FROM stations WHERE profile = 'reef'),
ov AS ({overlap_period}),
pw AS ({parse_water_samples}),
bounds AS (
  SELECT station_id, min(date_trunc('hour', time)) AS lo, max(date_trunc('hour', time)) AS hi FROM pw GROUP BY station_id
),
grid AS (SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM bounds),
means AS (
  SELECT station_id, date_trunc('hour', time) AS hour, avg(water_temp) AS water_temp, avg(ph) AS ph, avg(dissolved_oxygen_pct) AS dissolved_oxygen_pct, avg(chlorophyll_rfu) AS chlorophyll_rfu, avg(phycoerythrin_rfu) AS phycoerythrin_rfu, avg(turbidity) AS turbidity, avg(nitrate) AS nitrate, avg(specific_conductance) AS specific_conductance
  FROM pw GROUP BY station_id, date_trunc('hour', time)
),
water AS (
  SELECT g.station_id, g.hour, m.water_temp, m.ph, m.dissolved_oxygen_pct, m.chlorophyll_rfu, m.phycoerythrin_rfu, m.turbidity, m.nitrate, m.specific_conductance
  FROM grid g LEFT JOIN means m ON m.station_id = g.station_id AND m.hour = g.hour
  JOIN ov ON ov.station_id = g.station_id WHERE g.hour >= ov.start AND g.hour <= ov."end"
),
hw AS ({hourly_weather}),
prim AS (
  SELECT st.station_id, hw.* EXCLUDE (weather_station) FROM hw
  JOIN st ON st.weather_station = hw.weather_station
  JOIN ov ON ov.station_id = st.station_id WHERE hw.hour >= ov.start AND hw.hour <= ov."end"
),
back AS (
  SELECT st.station_id, hw.* EXCLUDE (weather_station) FROM hw
  JOIN st ON st.backup_weather_station = hw.weather_station
  JOIN ov ON ov.station_id = st.station_id WHERE hw.hour >= ov.start AND hw.hour <= ov."end"
),
j AS (
  SELECT coalesce(w.station_id, p.station_id) AS station_id, coalesce(w.hour, p.hour) AS hour,
    w.water_temp, w.ph, w.dissolved_oxygen_pct, w.chlorophyll_rfu, w.phycoerythrin_rfu, w.turbidity, w.nitrate, w.specific_conductance, p.barometric_pressure, p.wind_dir_avg, p.wind_speed_avg, p.wind_speed_max, p.air_temp, p.humidity, p.rain_accumulation, p.rain_intensity, p.rain_peak_intensity, p.water_level, p.solar_radiation
  FROM water w FULL JOIN prim p ON p.station_id = w.station_id AND p.hour = w.hour
)
SELECT j.station_id, j.hour, j.water_temp, j.ph, j.dissolved_oxygen_pct, j.chlorophyll_rfu, j.phycoerythrin_rfu, j.turbidity, j.nitrate, j.specific_conductance,
  coalesce(j.barometric_pressure, b.barometric_pressure) AS barometric_pressure, j.wind_dir_avg, coalesce(j.wind_speed_avg, b.wind_speed_avg) AS wind_speed_avg, j.wind_speed_max, coalesce(j.air_temp, b.air_temp) AS air_temp, coalesce(j.humidity, b.humidity) AS humidity, coalesce(j.rain_accumulation, b.rain_accumulation) AS rain_accumulation, j.rain_intensity, j.rain_peak_intensity, j.water_level, j.solar_radiation
FROM j LEFT JOIN back b ON b.station_id = j.station_id AND b.hour = j.hour
