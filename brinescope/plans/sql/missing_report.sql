-- Null hourly values of each of the 16 measurements per station.
WITH hourly AS ({hourly_readings}),
base AS (SELECT station_id, water_temp, ph, dissolved_oxygen_pct, dissolved_oxygen_mgl, dissolved_oxygen_umol, chlorophyll, salinity, conductivity, pressure, density, nitrate, fluorescence, transmissivity, beam_attenuation, tide_height, pco2 FROM hourly),
long AS (FROM base UNPIVOT INCLUDE NULLS (v FOR parameter IN (water_temp, ph, dissolved_oxygen_pct, dissolved_oxygen_mgl, dissolved_oxygen_umol, chlorophyll, salinity, conductivity, pressure, density, nitrate, fluorescence, transmissivity, beam_attenuation, tide_height, pco2)))
SELECT station_id, parameter, count(*) - count(v) AS missing, count(*) AS hours,
  100.0 * (count(*) - count(v)) / count(*) AS missing_pct
FROM long GROUP BY station_id, parameter
