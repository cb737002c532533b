-- Pearson r of every ordered pair of pier variables (label included) per station, each pair over
-- the hours where both values exist; NULL below two pairs or when a side is constant.
WITH rows AS ({pier_station_run}),
long AS (
  FROM (SELECT station_id, hour, water_temp, ph, dissolved_oxygen_pct, dissolved_oxygen_mgl, chlorophyll,
               salinity, conductivity, pressure, density, tide_height,
               CAST(safety_label AS DOUBLE) AS safety_label FROM rows)
  UNPIVOT INCLUDE NULLS (v FOR var IN (water_temp, ph, dissolved_oxygen_pct, dissolved_oxygen_mgl, chlorophyll,
                                      salinity, conductivity, pressure, density, tide_height, safety_label))
)
SELECT x.station_id, x.var AS a, y.var AS b, regr_count(x.v, y.v) AS n,
  CASE WHEN regr_count(x.v, y.v) >= 2 AND regr_sxx(x.v, y.v) > 0 AND regr_syy(x.v, y.v) > 0
       THEN regr_sxy(x.v, y.v) / sqrt(regr_sxx(x.v, y.v) * regr_syy(x.v, y.v)) END AS r
FROM long x JOIN long y ON x.station_id = y.station_id AND x.hour = y.hour AND x.var <> y.var
GROUP BY x.station_id, x.var, y.var
