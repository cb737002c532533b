-- Array stations: range-masked sample points, gapless hourly means per station,
-- the gauge's hourly tide mean, and the array hazard label.
WITH wide AS ({array_wide}),
masked AS (
  SELECT station_id, time,
    CASE WHEN water_temp < 5 OR water_temp > 35 THEN NULL ELSE water_temp END AS water_temp,
    CASE WHEN salinity < 0 OR salinity > 45 THEN NULL ELSE salinity END AS salinity,
    CASE WHEN chlorophyll < -1 OR chlorophyll > 200 THEN NULL ELSE chlorophyll END AS chlorophyll,
    CASE WHEN conductivity < 0 OR conductivity > 60 THEN NULL ELSE conductivity END AS conductivity,
    pressure,
    density,
    CASE WHEN ph < 6.5 OR ph > 9.5 THEN NULL ELSE ph END AS ph,
    ph_internal,
    CASE WHEN dissolved_oxygen_pct < 0 OR dissolved_oxygen_pct > 200 THEN NULL ELSE dissolved_oxygen_pct END AS dissolved_oxygen_pct,
    CASE WHEN dissolved_oxygen_mgl < 0 OR dissolved_oxygen_mgl > 20 THEN NULL ELSE dissolved_oxygen_mgl END AS dissolved_oxygen_mgl,
    water_temp_seaphox,
    salinity_seaphox,
    CASE WHEN turbidity < -1 OR turbidity > 200 THEN NULL ELSE turbidity END AS turbidity,
    CASE WHEN chlorophyll_eco < -1 OR chlorophyll_eco > 200 THEN NULL ELSE chlorophyll_eco END AS chlorophyll_eco,
    CASE WHEN fdom < -5 OR fdom > 500 THEN NULL ELSE fdom END AS fdom
  FROM wide
),
bounds AS (
  SELECT station_id, min(date_trunc('hour', time)) AS lo, max(date_trunc('hour', time)) AS hi
  FROM masked GROUP BY station_id
),
grid AS (SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM bounds),
means AS (
  SELECT station_id, date_trunc('hour', time) AS hour,
    avg(water_temp) AS water_temp, avg(salinity) AS salinity, avg(chlorophyll) AS chlorophyll, avg(conductivity) AS conductivity, avg(pressure) AS pressure, avg(density) AS density, avg(ph) AS ph, avg(ph_internal) AS ph_internal, avg(dissolved_oxygen_pct) AS dissolved_oxygen_pct, avg(dissolved_oxygen_mgl) AS dissolved_oxygen_mgl, avg(water_temp_seaphox) AS water_temp_seaphox, avg(salinity_seaphox) AS salinity_seaphox, avg(turbidity) AS turbidity, avg(chlorophyll_eco) AS chlorophyll_eco, avg(fdom) AS fdom
  FROM masked GROUP BY station_id, date_trunc('hour', time)
),
tide AS ({tide_hours}),
h AS (
  SELECT g.station_id, g.hour, m.water_temp, m.salinity, m.chlorophyll, m.conductivity, m.pressure, m.density, m.ph, m.ph_internal, m.dissolved_oxygen_pct, m.dissolved_oxygen_mgl, m.water_temp_seaphox, m.salinity_seaphox, m.turbidity, m.chlorophyll_eco, m.fdom, t.tide_height
  FROM grid g
  JOIN stations s ON s.station_id = g.station_id AND s.profile = 'array'
  LEFT JOIN means m ON m.station_id = g.station_id AND m.hour = g.hour
  LEFT JOIN tide t ON t.tide_station = s.tide_station AND t.hour = g.hour
)
SELECT *,
  CAST(CASE
    WHEN coalesce(dissolved_oxygen_mgl < 2, false) OR coalesce(dissolved_oxygen_pct < 30, false)
      OR coalesce(ph < 6.5 OR ph > 9, false) OR coalesce(water_temp < 8 OR water_temp > 28, false)
      OR coalesce(salinity < 15, false) OR coalesce(turbidity > 50, false) THEN 2
    WHEN coalesce(dissolved_oxygen_mgl >= 2 AND dissolved_oxygen_mgl < 4, false)
      OR coalesce(dissolved_oxygen_pct >= 30 AND dissolved_oxygen_pct < 50, false)
      OR coalesce((ph >= 6.5 AND ph < 7.5) OR (ph > 8.3 AND ph <= 9), false)
      OR coalesce((water_temp >= 8 AND water_temp < 10) OR (water_temp > 24 AND water_temp <= 28), false)
      OR coalesce(salinity >= 15 AND salinity < 28, false)
      OR coalesce(chlorophyll > 20, false) OR coalesce(chlorophyll_eco > 20, false)
      OR coalesce(turbidity > 20 AND turbidity <= 50, false) OR coalesce(fdom > 50, false) THEN 1
    ELSE 0 END AS INTEGER) AS safety_label
FROM h
