-- Change of pier parameters over 1, 6 and 24 hourly rows.
SELECT station_id, hour,
  water_temp - lag(water_temp, 1) OVER w AS water_temp_diff_1h,
  water_temp - lag(water_temp, 6) OVER w AS water_temp_diff_6h,
  water_temp - lag(water_temp, 24) OVER w AS water_temp_diff_24h,
  ph - lag(ph, 1) OVER w AS ph_diff_1h,
  ph - lag(ph, 6) OVER w AS ph_diff_6h,
  ph - lag(ph, 24) OVER w AS ph_diff_24h,
  dissolved_oxygen_pct - lag(dissolved_oxygen_pct, 1) OVER w AS dissolved_oxygen_pct_diff_1h,
  dissolved_oxygen_pct - lag(dissolved_oxygen_pct, 6) OVER w AS dissolved_oxygen_pct_diff_6h,
  dissolved_oxygen_pct - lag(dissolved_oxygen_pct, 24) OVER w AS dissolved_oxygen_pct_diff_24h,
  dissolved_oxygen_mgl - lag(dissolved_oxygen_mgl, 1) OVER w AS dissolved_oxygen_mgl_diff_1h,
  dissolved_oxygen_mgl - lag(dissolved_oxygen_mgl, 6) OVER w AS dissolved_oxygen_mgl_diff_6h,
  dissolved_oxygen_mgl - lag(dissolved_oxygen_mgl, 24) OVER w AS dissolved_oxygen_mgl_diff_24h,
  chlorophyll - lag(chlorophyll, 1) OVER w AS chlorophyll_diff_1h,
  chlorophyll - lag(chlorophyll, 6) OVER w AS chlorophyll_diff_6h,
  chlorophyll - lag(chlorophyll, 24) OVER w AS chlorophyll_diff_24h,
  salinity - lag(salinity, 1) OVER w AS salinity_diff_1h,
  salinity - lag(salinity, 6) OVER w AS salinity_diff_6h,
  salinity - lag(salinity, 24) OVER w AS salinity_diff_24h,
  pressure - lag(pressure, 1) OVER w AS pressure_diff_1h,
  pressure - lag(pressure, 6) OVER w AS pressure_diff_6h,
  pressure - lag(pressure, 24) OVER w AS pressure_diff_24h
FROM ({pier_hours})
WINDOW w AS (PARTITION BY station_id ORDER BY hour)
