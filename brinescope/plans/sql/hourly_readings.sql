-- Gapless hourly grid per station from its first to its last reading hour,
-- with the mean of each measurement's non-null values in the hour.
WITH clean AS ({clean_readings}),
bounds AS (
  SELECT station_id, min(date_trunc('hour', time)) AS lo, max(date_trunc('hour', time)) AS hi
  FROM clean GROUP BY station_id
),
grid AS (
  SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM bounds
),
means AS (
  SELECT station_id, date_trunc('hour', time) AS hour,
    avg(water_temp) AS water_temp, avg(ph) AS ph, avg(dissolved_oxygen_pct) AS dissolved_oxygen_pct, avg(dissolved_oxygen_mgl) AS dissolved_oxygen_mgl, avg(dissolved_oxygen_umol) AS dissolved_oxygen_umol, avg(chlorophyll) AS chlorophyll, avg(salinity) AS salinity, avg(conductivity) AS conductivity, avg(pressure) AS pressure, avg(density) AS density, avg(nitrate) AS nitrate, avg(fluorescence) AS fluorescence, avg(transmissivity) AS transmissivity, avg(beam_attenuation) AS beam_attenuation, avg(tide_height) AS tide_height, avg(pco2) AS pco2
  FROM clean GROUP BY station_id, date_trunc('hour', time)
)
SELECT g.station_id, g.hour,
  a.water_temp,
  a.ph,
  a.dissolved_oxygen_pct,
  a.dissolved_oxygen_mgl,
  a.dissolved_oxygen_umol,
  a.chlorophyll,
  a.salinity,
  a.conductivity,
  a.pressure,
  a.density,
  a.nitrate,
  a.fluorescence,
  a.transmissivity,
  a.beam_attenuation,
  a.tide_height,
  a.pco2
FROM grid g LEFT JOIN means a ON g.station_id = a.station_id AND g.hour = a.hour
