-- Pearson r of each pier parameter with the numeric hazard label per station.
WITH rows AS ({pier_station_run}),
long AS (
  FROM (SELECT station_id, CAST(safety_label AS DOUBLE) AS label, water_temp, ph, dissolved_oxygen_pct,
               dissolved_oxygen_mgl, chlorophyll, salinity, conductivity, pressure, density, tide_height FROM rows)
  UNPIVOT INCLUDE NULLS (v FOR feature IN (water_temp, ph, dissolved_oxygen_pct, dissolved_oxygen_mgl, chlorophyll,
                                          salinity, conductivity, pressure, density, tide_height))
)
SELECT station_id, feature, regr_count(v, label) AS n,
  CASE WHEN regr_count(v, label) >= 2 AND regr_sxx(v, label) > 0 AND regr_syy(v, label) > 0
       THEN regr_sxy(v, label) / sqrt(regr_sxx(v, label) * regr_syy(v, label)) END AS r
FROM long GROUP BY station_id, feature
