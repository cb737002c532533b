-- Value of each pier parameter 1, 6, 12, 24 and 48 hourly rows earlier.
SELECT station_id, hour,
  lag(water_temp, 1) OVER w AS water_temp_lag_1h,
  lag(water_temp, 6) OVER w AS water_temp_lag_6h,
  lag(water_temp, 12) OVER w AS water_temp_lag_12h,
  lag(water_temp, 24) OVER w AS water_temp_lag_24h,
  lag(water_temp, 48) OVER w AS water_temp_lag_48h,
  lag(ph, 1) OVER w AS ph_lag_1h,
  lag(ph, 6) OVER w AS ph_lag_6h,
  lag(ph, 12) OVER w AS ph_lag_12h,
  lag(ph, 24) OVER w AS ph_lag_24h,
  lag(ph, 48) OVER w AS ph_lag_48h,
  lag(dissolved_oxygen_pct, 1) OVER w AS dissolved_oxygen_pct_lag_1h,
  lag(dissolved_oxygen_pct, 6) OVER w AS dissolved_oxygen_pct_lag_6h,
  lag(dissolved_oxygen_pct, 12) OVER w AS dissolved_oxygen_pct_lag_12h,
  lag(dissolved_oxygen_pct, 24) OVER w AS dissolved_oxygen_pct_lag_24h,
  lag(dissolved_oxygen_pct, 48) OVER w AS dissolved_oxygen_pct_lag_48h,
  lag(dissolved_oxygen_mgl, 1) OVER w AS dissolved_oxygen_mgl_lag_1h,
  lag(dissolved_oxygen_mgl, 6) OVER w AS dissolved_oxygen_mgl_lag_6h,
  lag(dissolved_oxygen_mgl, 12) OVER w AS dissolved_oxygen_mgl_lag_12h,
  lag(dissolved_oxygen_mgl, 24) OVER w AS dissolved_oxygen_mgl_lag_24h,
  lag(dissolved_oxygen_mgl, 48) OVER w AS dissolved_oxygen_mgl_lag_48h,
  lag(chlorophyll, 1) OVER w AS chlorophyll_lag_1h,
  lag(chlorophyll, 6) OVER w AS chlorophyll_lag_6h,
  lag(chlorophyll, 12) OVER w AS chlorophyll_lag_12h,
  lag(chlorophyll, 24) OVER w AS chlorophyll_lag_24h,
  lag(chlorophyll, 48) OVER w AS chlorophyll_lag_48h,
  lag(salinity, 1) OVER w AS salinity_lag_1h,
  lag(salinity, 6) OVER w AS salinity_lag_6h,
  lag(salinity, 12) OVER w AS salinity_lag_12h,
  lag(salinity, 24) OVER w AS salinity_lag_24h,
  lag(salinity, 48) OVER w AS salinity_lag_48h,
  lag(conductivity, 1) OVER w AS conductivity_lag_1h,
  lag(conductivity, 6) OVER w AS conductivity_lag_6h,
  lag(conductivity, 12) OVER w AS conductivity_lag_12h,
  lag(conductivity, 24) OVER w AS conductivity_lag_24h,
  lag(conductivity, 48) OVER w AS conductivity_lag_48h,
  lag(pressure, 1) OVER w AS pressure_lag_1h,
  lag(pressure, 6) OVER w AS pressure_lag_6h,
  lag(pressure, 12) OVER w AS pressure_lag_12h,
  lag(pressure, 24) OVER w AS pressure_lag_24h,
  lag(pressure, 48) OVER w AS pressure_lag_48h,
  lag(density, 1) OVER w AS density_lag_1h,
  lag(density, 6) OVER w AS density_lag_6h,
  lag(density, 12) OVER w AS density_lag_12h,
  lag(density, 24) OVER w AS density_lag_24h,
  lag(density, 48) OVER w AS density_lag_48h
FROM ({pier_hours})
WINDOW w AS (PARTITION BY station_id ORDER BY hour)
