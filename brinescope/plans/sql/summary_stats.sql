-- Per station and measurement with a value: count, mean, sample standard
-- deviation, min, exact quartiles (linear interpolation), max, and the shares of
-- the station's cleaned rows that miss or carry the measurement.
WITH clean AS ({clean_readings}),
station_rows AS (SELECT station_id, count(*) AS total FROM clean GROUP BY station_id),
base AS (SELECT station_id, water_temp, ph, dissolved_oxygen_pct, dissolved_oxygen_mgl, dissolved_oxygen_umol, chlorophyll, salinity, conductivity, pressure, density, nitrate, fluorescence, transmissivity, beam_attenuation, tide_height, pco2 FROM clean),
long AS (UNPIVOT base ON water_temp, ph, dissolved_oxygen_pct, dissolved_oxygen_mgl, dissolved_oxygen_umol, chlorophyll, salinity, conductivity, pressure, density, nitrate, fluorescence, transmissivity, beam_attenuation, tide_height, pco2 INTO NAME parameter VALUE v)
SELECT l.station_id, l.parameter, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max,
  100.0 * (any_value(r.total) - count(*)) / any_value(r.total) AS missing_pct,
  100.0 - 100.0 * (any_value(r.total) - count(*)) / any_value(r.total) AS valid_pct
FROM long l JOIN station_rows r ON r.station_id = l.station_id
GROUP BY l.station_id, l.parameter
