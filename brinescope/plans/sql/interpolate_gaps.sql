-- Straight-line interpolation of each pier parameter by row position between the neighbouring
-- values; leading and trailing gaps take the nearest value.
WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY hour) AS pos FROM ({pier_hours})
),
n AS (
  SELECT station_id, hour, pos, water_temp, ph, dissolved_oxygen_pct, dissolved_oxygen_mgl, chlorophyll, salinity, conductivity, pressure, density,
    max(CASE WHEN water_temp IS NOT NULL THEN pos END) OVER before AS water_temp_pp, last_value(water_temp IGNORE NULLS) OVER before AS water_temp_pv, min(CASE WHEN water_temp IS NOT NULL THEN pos END) OVER after AS water_temp_np, first_value(water_temp IGNORE NULLS) OVER after AS water_temp_nv,
    max(CASE WHEN ph IS NOT NULL THEN pos END) OVER before AS ph_pp, last_value(ph IGNORE NULLS) OVER before AS ph_pv, min(CASE WHEN ph IS NOT NULL THEN pos END) OVER after AS ph_np, first_value(ph IGNORE NULLS) OVER after AS ph_nv,
    max(CASE WHEN dissolved_oxygen_pct IS NOT NULL THEN pos END) OVER before AS dissolved_oxygen_pct_pp, last_value(dissolved_oxygen_pct IGNORE NULLS) OVER before AS dissolved_oxygen_pct_pv, min(CASE WHEN dissolved_oxygen_pct IS NOT NULL THEN pos END) OVER after AS dissolved_oxygen_pct_np, first_value(dissolved_oxygen_pct IGNORE NULLS) OVER after AS dissolved_oxygen_pct_nv,
    max(CASE WHEN dissolved_oxygen_mgl IS NOT NULL THEN pos END) OVER before AS dissolved_oxygen_mgl_pp, last_value(dissolved_oxygen_mgl IGNORE NULLS) OVER before AS dissolved_oxygen_mgl_pv, min(CASE WHEN dissolved_oxygen_mgl IS NOT NULL THEN pos END) OVER after AS dissolved_oxygen_mgl_np, first_value(dissolved_oxygen_mgl IGNORE NULLS) OVER after AS dissolved_oxygen_mgl_nv,
    max(CASE WHEN chlorophyll IS NOT NULL THEN pos END) OVER before AS chlorophyll_pp, last_value(chlorophyll IGNORE NULLS) OVER before AS chlorophyll_pv, min(CASE WHEN chlorophyll IS NOT NULL THEN pos END) OVER after AS chlorophyll_np, first_value(chlorophyll IGNORE NULLS) OVER after AS chlorophyll_nv,
    max(CASE WHEN salinity IS NOT NULL THEN pos END) OVER before AS salinity_pp, last_value(salinity IGNORE NULLS) OVER before AS salinity_pv, min(CASE WHEN salinity IS NOT NULL THEN pos END) OVER after AS salinity_np, first_value(salinity IGNORE NULLS) OVER after AS salinity_nv,
    max(CASE WHEN conductivity IS NOT NULL THEN pos END) OVER before AS conductivity_pp, last_value(conductivity IGNORE NULLS) OVER before AS conductivity_pv, min(CASE WHEN conductivity IS NOT NULL THEN pos END) OVER after AS conductivity_np, first_value(conductivity IGNORE NULLS) OVER after AS conductivity_nv,
    max(CASE WHEN pressure IS NOT NULL THEN pos END) OVER before AS pressure_pp, last_value(pressure IGNORE NULLS) OVER before AS pressure_pv, min(CASE WHEN pressure IS NOT NULL THEN pos END) OVER after AS pressure_np, first_value(pressure IGNORE NULLS) OVER after AS pressure_nv,
    max(CASE WHEN density IS NOT NULL THEN pos END) OVER before AS density_pp, last_value(density IGNORE NULLS) OVER before AS density_pv, min(CASE WHEN density IS NOT NULL THEN pos END) OVER after AS density_np, first_value(density IGNORE NULLS) OVER after AS density_nv
  FROM p
  WINDOW before AS (PARTITION BY station_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         after AS (PARTITION BY station_id ORDER BY hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT station_id, hour,
  CASE WHEN water_temp IS NOT NULL THEN water_temp WHEN water_temp_pp IS NOT NULL AND water_temp_np IS NOT NULL THEN water_temp_pv + (pos - water_temp_pp) / (water_temp_np - water_temp_pp) * (water_temp_nv - water_temp_pv) ELSE coalesce(water_temp_pv, water_temp_nv) END AS water_temp,
  CASE WHEN ph IS NOT NULL THEN ph WHEN ph_pp IS NOT NULL AND ph_np IS NOT NULL THEN ph_pv + (pos - ph_pp) / (ph_np - ph_pp) * (ph_nv - ph_pv) ELSE coalesce(ph_pv, ph_nv) END AS ph,
  CASE WHEN dissolved_oxygen_pct IS NOT NULL THEN dissolved_oxygen_pct WHEN dissolved_oxygen_pct_pp IS NOT NULL AND dissolved_oxygen_pct_np IS NOT NULL THEN dissolved_oxygen_pct_pv + (pos - dissolved_oxygen_pct_pp) / (dissolved_oxygen_pct_np - dissolved_oxygen_pct_pp) * (dissolved_oxygen_pct_nv - dissolved_oxygen_pct_pv) ELSE coalesce(dissolved_oxygen_pct_pv, dissolved_oxygen_pct_nv) END AS dissolved_oxygen_pct,
  CASE WHEN dissolved_oxygen_mgl IS NOT NULL THEN dissolved_oxygen_mgl WHEN dissolved_oxygen_mgl_pp IS NOT NULL AND dissolved_oxygen_mgl_np IS NOT NULL THEN dissolved_oxygen_mgl_pv + (pos - dissolved_oxygen_mgl_pp) / (dissolved_oxygen_mgl_np - dissolved_oxygen_mgl_pp) * (dissolved_oxygen_mgl_nv - dissolved_oxygen_mgl_pv) ELSE coalesce(dissolved_oxygen_mgl_pv, dissolved_oxygen_mgl_nv) END AS dissolved_oxygen_mgl,
  CASE WHEN chlorophyll IS NOT NULL THEN chlorophyll WHEN chlorophyll_pp IS NOT NULL AND chlorophyll_np IS NOT NULL THEN chlorophyll_pv + (pos - chlorophyll_pp) / (chlorophyll_np - chlorophyll_pp) * (chlorophyll_nv - chlorophyll_pv) ELSE coalesce(chlorophyll_pv, chlorophyll_nv) END AS chlorophyll,
  CASE WHEN salinity IS NOT NULL THEN salinity WHEN salinity_pp IS NOT NULL AND salinity_np IS NOT NULL THEN salinity_pv + (pos - salinity_pp) / (salinity_np - salinity_pp) * (salinity_nv - salinity_pv) ELSE coalesce(salinity_pv, salinity_nv) END AS salinity,
  CASE WHEN conductivity IS NOT NULL THEN conductivity WHEN conductivity_pp IS NOT NULL AND conductivity_np IS NOT NULL THEN conductivity_pv + (pos - conductivity_pp) / (conductivity_np - conductivity_pp) * (conductivity_nv - conductivity_pv) ELSE coalesce(conductivity_pv, conductivity_nv) END AS conductivity,
  CASE WHEN pressure IS NOT NULL THEN pressure WHEN pressure_pp IS NOT NULL AND pressure_np IS NOT NULL THEN pressure_pv + (pos - pressure_pp) / (pressure_np - pressure_pp) * (pressure_nv - pressure_pv) ELSE coalesce(pressure_pv, pressure_nv) END AS pressure,
  CASE WHEN density IS NOT NULL THEN density WHEN density_pp IS NOT NULL AND density_np IS NOT NULL THEN density_pv + (pos - density_pp) / (density_np - density_pp) * (density_nv - density_pv) ELSE coalesce(density_pv, density_nv) END AS density
FROM n
