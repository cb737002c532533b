-- Each pier parameter's gaps take the last earlier value; the leading gap takes the first value.
SELECT station_id, hour,
  coalesce(water_temp, last_value(water_temp IGNORE NULLS) OVER before, first_value(water_temp IGNORE NULLS) OVER whole) AS water_temp,
  coalesce(ph, last_value(ph IGNORE NULLS) OVER before, first_value(ph IGNORE NULLS) OVER whole) AS ph,
  coalesce(dissolved_oxygen_pct, last_value(dissolved_oxygen_pct IGNORE NULLS) OVER before, first_value(dissolved_oxygen_pct IGNORE NULLS) OVER whole) AS dissolved_oxygen_pct,
  coalesce(dissolved_oxygen_mgl, last_value(dissolved_oxygen_mgl IGNORE NULLS) OVER before, first_value(dissolved_oxygen_mgl IGNORE NULLS) OVER whole) AS dissolved_oxygen_mgl,
  coalesce(chlorophyll, last_value(chlorophyll IGNORE NULLS) OVER before, first_value(chlorophyll IGNORE NULLS) OVER whole) AS chlorophyll,
  coalesce(salinity, last_value(salinity IGNORE NULLS) OVER before, first_value(salinity IGNORE NULLS) OVER whole) AS salinity,
  coalesce(conductivity, last_value(conductivity IGNORE NULLS) OVER before, first_value(conductivity IGNORE NULLS) OVER whole) AS conductivity,
  coalesce(pressure, last_value(pressure IGNORE NULLS) OVER before, first_value(pressure IGNORE NULLS) OVER whole) AS pressure,
  coalesce(density, last_value(density IGNORE NULLS) OVER before, first_value(density IGNORE NULLS) OVER whole) AS density
FROM ({pier_hours})
WINDOW before AS (PARTITION BY station_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       whole AS (PARTITION BY station_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
