-- Reef sonde records: epoch milliseconds to time, NaN and out-of-range values
-- to NULL, negative nitrate to zero.
SELECT w.station_id, make_timestamp(w.timestamp_ms * 1000) AS time,
  CASE WHEN (NOT isfinite(water_temp) AND NOT isinf(water_temp)) OR water_temp < 10 OR water_temp > 40 THEN NULL ELSE water_temp END AS water_temp,
  CASE WHEN (NOT isfinite(ph) AND NOT isinf(ph)) OR ph < 0 OR ph > 14 THEN NULL ELSE ph END AS ph,
  CASE WHEN (NOT isfinite(dissolved_oxygen_pct) AND NOT isinf(dissolved_oxygen_pct)) OR dissolved_oxygen_pct < 0 OR dissolved_oxygen_pct > 200 THEN NULL ELSE dissolved_oxygen_pct END AS dissolved_oxygen_pct,
  CASE WHEN (NOT isfinite(chlorophyll_rfu) AND NOT isinf(chlorophyll_rfu)) THEN NULL ELSE chlorophyll_rfu END AS chlorophyll_rfu,
  CASE WHEN (NOT isfinite(phycoerythrin_rfu) AND NOT isinf(phycoerythrin_rfu)) THEN NULL ELSE phycoerythrin_rfu END AS phycoerythrin_rfu,
  CASE WHEN (NOT isfinite(turbidity) AND NOT isinf(turbidity)) OR turbidity > 1000 THEN NULL ELSE turbidity END AS turbidity,
  CASE WHEN (NOT isfinite(nitrate) AND NOT isinf(nitrate)) OR nitrate > 100 THEN NULL WHEN nitrate < 0 THEN 0.0 ELSE nitrate END AS nitrate,
  CASE WHEN (NOT isfinite(specific_conductance) AND NOT isinf(specific_conductance)) THEN NULL ELSE specific_conductance END AS specific_conductance
FROM water_samples w JOIN stations s ON s.station_id = w.station_id AND s.profile = 'reef'
