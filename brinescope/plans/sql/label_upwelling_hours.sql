-- Hazard label of each upwelling station hour: 2 when a DANGER rule holds,
-- else 1 when a CAUTION rule holds, else 0.  A NULL value matches no rule.
WITH h AS (
  SELECT hr.* FROM ({hourly_readings}) hr
  JOIN stations s ON hr.station_id = s.station_id WHERE s.profile = 'upwelling'
)
SELECT station_id, hour,
  CAST(CASE
    WHEN coalesce(dissolved_oxygen_pct < 25, false) OR coalesce(dissolved_oxygen_umol < 60, false)
      OR coalesce(ph < 7 OR ph > 9, false) OR coalesce(water_temp < 6 OR water_temp > 22, false)
      OR coalesce(salinity < 25, false) OR coalesce(nitrate > 40, false)
      OR coalesce(fluorescence > 80, false) THEN 2
    WHEN coalesce(dissolved_oxygen_pct >= 25 AND dissolved_oxygen_pct < 50, false)
      OR coalesce(dissolved_oxygen_umol >= 60 AND dissolved_oxygen_umol < 150, false)
      OR coalesce((ph >= 7 AND ph < 7.6) OR (ph > 8.3 AND ph <= 9), false)
      OR coalesce((water_temp >= 6 AND water_temp < 8) OR (water_temp > 18 AND water_temp <= 22), false)
      OR coalesce(salinity >= 25 AND salinity < 30, false)
      OR coalesce(nitrate > 15 AND nitrate <= 40, false)
      OR coalesce(fluorescence > 30 AND fluorescence <= 80, false)
      OR coalesce(beam_attenuation > 40, false) THEN 1
    ELSE 0 END AS INTEGER) AS safety_label
FROM h
