-- Mean of each pier parameter within SAFE, CAUTION and DANGER hours, and the DANGER to SAFE ratio.
WITH rows AS ({pier_station_run}),
long AS (
  FROM (SELECT station_id, safety_label, water_temp, ph, dissolved_oxygen_pct, dissolved_oxygen_mgl, chlorophyll,
               salinity, conductivity, pressure, density, tide_height FROM rows)
  UNPIVOT INCLUDE NULLS (v FOR parameter IN (water_temp, ph, dissolved_oxygen_pct, dissolved_oxygen_mgl, chlorophyll,
                                            salinity, conductivity, pressure, density, tide_height))
),
means AS (
  SELECT station_id, parameter,
    avg(v) FILTER (WHERE safety_label = 0) AS safe_mean,
    avg(v) FILTER (WHERE safety_label = 1) AS caution_mean,
    avg(v) FILTER (WHERE safety_label = 2) AS danger_mean
  FROM long GROUP BY station_id, parameter
)
SELECT station_id, parameter, safe_mean, caution_mean, danger_mean,
  CASE WHEN safe_mean <> 0 THEN danger_mean / safe_mean END AS danger_vs_safe
FROM means
