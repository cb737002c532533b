-- Generic stations: gapless hourly water means, the weather station's hourly grid and the weather
-- service's hourly means, full-joined on the hour; humidity is the mean of its non-null versions;
-- then the gauge's hourly tide mean.
WITH st AS (SELECT station_id, weather_station, tide_station FROM stations WHERE profile = 'generic'),
w AS (
  SELECT w.station_id, make_timestamp(w.timestamp_ms * 1000) AS time,
    CASE WHEN NOT isfinite(water_temp) AND NOT isinf(water_temp) THEN NULL ELSE water_temp END AS water_temp, CASE WHEN NOT isfinite(ph) AND NOT isinf(ph) THEN NULL ELSE ph END AS ph, CASE WHEN NOT isfinite(dissolved_oxygen) AND NOT isinf(dissolved_oxygen) THEN NULL ELSE dissolved_oxygen END AS dissolved_oxygen, CASE WHEN NOT isfinite(chlorophyll) AND NOT isinf(chlorophyll) THEN NULL ELSE chlorophyll END AS chlorophyll, CASE WHEN NOT isfinite(phycocyanin) AND NOT isinf(phycocyanin) THEN NULL ELSE phycocyanin END AS phycocyanin, CASE WHEN NOT isfinite(turbidity) AND NOT isinf(turbidity) THEN NULL ELSE turbidity END AS turbidity, CASE WHEN NOT isfinite(nitrate) AND NOT isinf(nitrate) THEN NULL ELSE nitrate END AS nitrate
  FROM water_samples w JOIN st ON st.station_id = w.station_id
),
bounds AS (
  SELECT station_id, min(date_trunc('hour', time)) AS lo, max(date_trunc('hour', time)) AS hi FROM w GROUP BY station_id
),
grid AS (SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM bounds),
means AS (
  SELECT station_id, date_trunc('hour', time) AS hour, avg(water_temp) AS water_temp, avg(ph) AS ph, avg(dissolved_oxygen) AS dissolved_oxygen, avg(chlorophyll) AS chlorophyll, avg(phycocyanin) AS phycocyanin, avg(turbidity) AS turbidity, avg(nitrate) AS nitrate
  FROM w GROUP BY station_id, date_trunc('hour', time)
),
water AS (
  SELECT g.station_id, g.hour, m.water_temp, m.ph, m.dissolved_oxygen, m.chlorophyll, m.phycocyanin, m.turbidity, m.nitrate
  FROM grid g LEFT JOIN means m ON m.station_id = g.station_id AND m.hour = g.hour
),
wx AS (
  SELECT st.station_id, h.hour, h.barometric_pressure, h.wind_dir_avg, h.wind_speed_avg, h.wind_speed_max, h.air_temp, h.humidity, h.rain_accumulation, h.rain_intensity, h.rain_peak_intensity, h.water_level, h.solar_radiation
  FROM ({hourly_weather}) h JOIN st ON st.weather_station = h.weather_station
),
ext AS (
  SELECT e.station_id, date_trunc('hour', e.time AT TIME ZONE 'UTC') AS hour,
    avg(CASE WHEN NOT isfinite(e.cloud_cover) AND NOT isinf(e.cloud_cover) THEN NULL ELSE e.cloud_cover END) AS cloud_cover, avg(CASE WHEN NOT isfinite(e.dew_point) AND NOT isinf(e.dew_point) THEN NULL ELSE e.dew_point END) AS dew_point, avg(CASE WHEN NOT isfinite(e.humidity) AND NOT isinf(e.humidity) THEN NULL ELSE e.humidity END) AS humidity, avg(CASE WHEN NOT isfinite(e.precip_intensity) AND NOT isinf(e.precip_intensity) THEN NULL ELSE e.precip_intensity END) AS precip_intensity, avg(CASE WHEN NOT isfinite(e.precip_probability) AND NOT isinf(e.precip_probability) THEN NULL ELSE e.precip_probability END) AS precip_probability, avg(CASE WHEN NOT isfinite(e.pressure_sea_level) AND NOT isinf(e.pressure_sea_level) THEN NULL ELSE e.pressure_sea_level END) AS pressure_sea_level, avg(CASE WHEN NOT isfinite(e.pressure_surface) AND NOT isinf(e.pressure_surface) THEN NULL ELSE e.pressure_surface END) AS pressure_surface, avg(CASE WHEN NOT isfinite(e.temperature) AND NOT isinf(e.temperature) THEN NULL ELSE e.temperature END) AS temperature, avg(CASE WHEN NOT isfinite(e.temperature_apparent) AND NOT isinf(e.temperature_apparent) THEN NULL ELSE e.temperature_apparent END) AS temperature_apparent, avg(CASE WHEN NOT isfinite(e.uv_index) AND NOT isinf(e.uv_index) THEN NULL ELSE e.uv_index END) AS uv_index, avg(CASE WHEN NOT isfinite(e.wind_direction) AND NOT isinf(e.wind_direction) THEN NULL ELSE e.wind_direction END) AS wind_direction, avg(CASE WHEN NOT isfinite(e.wind_speed) AND NOT isinf(e.wind_speed) THEN NULL ELSE e.wind_speed END) AS wind_speed
  FROM external_weather e JOIN st ON st.station_id = e.station_id
  GROUP BY e.station_id, date_trunc('hour', e.time AT TIME ZONE 'UTC')
),
j AS (
  SELECT coalesce(water.station_id, wx.station_id, ext.station_id) AS station_id,
    coalesce(water.hour, wx.hour, ext.hour) AS hour,
    water.water_temp, water.ph, water.dissolved_oxygen, water.chlorophyll, water.phycocyanin, water.turbidity, water.nitrate,
    wx.barometric_pressure, wx.wind_dir_avg, wx.wind_speed_avg, wx.wind_speed_max, wx.air_temp, wx.rain_accumulation, wx.rain_intensity, wx.rain_peak_intensity, wx.water_level, wx.solar_radiation,
    CASE WHEN wx.humidity IS NULL THEN ext.humidity WHEN ext.humidity IS NULL THEN wx.humidity
         ELSE (wx.humidity + ext.humidity) / 2 END AS humidity,
    ext.cloud_cover, ext.dew_point, ext.precip_intensity, ext.precip_probability, ext.pressure_sea_level, ext.pressure_surface, ext.temperature, ext.temperature_apparent, ext.uv_index, ext.wind_direction, ext.wind_speed
  FROM water
  FULL JOIN wx ON wx.station_id = water.station_id AND wx.hour = water.hour
  FULL JOIN ext ON ext.station_id = coalesce(water.station_id, wx.station_id) AND ext.hour = coalesce(water.hour, wx.hour)
),
tide AS ({tide_hours})
SELECT j.*, t.tide_height
FROM j JOIN st ON st.station_id = j.station_id
LEFT JOIN tide t ON t.tide_station = st.tide_station AND t.hour = j.hour
