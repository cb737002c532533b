-- Pearson r of each upwelling parameter with the 0/1 unsafe flag, kept where it rests on more
-- than 100 complete pairs and is defined.
WITH lab AS ({label_upwelling_hours}),
h AS (
  SELECT u.*, CAST(l.safety_label > 0 AS DOUBLE) AS is_unsafe
  FROM ({upwelling_hours}) u JOIN lab l ON l.station_id = u.station_id AND l.hour = u.hour
),
long AS (
  FROM (SELECT station_id, is_unsafe, water_temp, ph, dissolved_oxygen_pct, dissolved_oxygen_umol, nitrate, salinity,
               conductivity, fluorescence, transmissivity, beam_attenuation, tide_height, pco2 FROM h)
  UNPIVOT INCLUDE NULLS (v FOR feature IN (water_temp, ph, dissolved_oxygen_pct, dissolved_oxygen_umol, nitrate,
                                          salinity, conductivity, fluorescence, transmissivity, beam_attenuation,
                                          tide_height, pco2))
),
c AS (
  SELECT station_id, feature, regr_count(v, is_unsafe) AS n,
    CASE WHEN regr_count(v, is_unsafe) >= 2 AND regr_sxx(v, is_unsafe) > 0 AND regr_syy(v, is_unsafe) > 0
         THEN regr_sxy(v, is_unsafe) / sqrt(regr_sxx(v, is_unsafe) * regr_syy(v, is_unsafe)) END AS r
  FROM long GROUP BY station_id, feature
)
SELECT * FROM c WHERE n > 100 AND r IS NOT NULL
