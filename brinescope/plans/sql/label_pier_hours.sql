-- Hazard label of each pier station hour: 2 when a DANGER rule holds, else 1
-- when a CAUTION rule holds, else 0.  A NULL value matches no rule.
WITH h AS (
  SELECT hr.* FROM ({hourly_readings}) hr
  JOIN stations s ON hr.station_id = s.station_id WHERE s.profile = 'pier'
)
SELECT station_id, hour,
  CAST(CASE
    WHEN coalesce(dissolved_oxygen_mgl < 2, false) OR coalesce(dissolved_oxygen_pct < 30, false)
      OR coalesce(ph < 6.5 OR ph > 9, false) OR coalesce(water_temp < 8 OR water_temp > 28, false)
      OR coalesce(salinity < 15, false) THEN 2
    WHEN coalesce(dissolved_oxygen_mgl >= 2 AND dissolved_oxygen_mgl < 4, false)
      OR coalesce(dissolved_oxygen_pct >= 30 AND dissolved_oxygen_pct < 50, false)
      OR coalesce((ph >= 6.5 AND ph < 7.5) OR (ph > 8.3 AND ph <= 9), false)
      OR coalesce((water_temp >= 8 AND water_temp < 10) OR (water_temp > 24 AND water_temp <= 28), false)
      OR coalesce(salinity >= 15 AND salinity < 28, false)
      OR coalesce(chlorophyll > 20, false) OR coalesce(chlorophyll > 40, false) THEN 1
    ELSE 0 END AS INTEGER) AS safety_label
FROM h
