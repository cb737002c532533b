-- Hours matching each named pier hazard rule per station, DANGER and CAUTION tiers apart.
WITH h AS (
  SELECT hr.* FROM ({hourly_readings}) hr
  JOIN stations s ON hr.station_id = s.station_id WHERE s.profile = 'pier'
),
hits AS (
  SELECT station_id, 'DANGER' AS tier, 'do_mgl' AS rule, dissolved_oxygen_mgl < 2 AS hit FROM h
  UNION ALL SELECT station_id, 'DANGER', 'do_pct', dissolved_oxygen_pct < 30 FROM h
  UNION ALL SELECT station_id, 'DANGER', 'ph', ph < 6.5 OR ph > 9 FROM h
  UNION ALL SELECT station_id, 'DANGER', 'water_temp', water_temp < 8 OR water_temp > 28 FROM h
  UNION ALL SELECT station_id, 'DANGER', 'salinity', salinity < 15 FROM h
  UNION ALL SELECT station_id, 'CAUTION', 'do_mgl', dissolved_oxygen_mgl >= 2 AND dissolved_oxygen_mgl < 4 FROM h
  UNION ALL SELECT station_id, 'CAUTION', 'do_pct', dissolved_oxygen_pct >= 30 AND dissolved_oxygen_pct < 50 FROM h
  UNION ALL SELECT station_id, 'CAUTION', 'ph', (ph >= 6.5 AND ph < 7.5) OR (ph > 8.3 AND ph <= 9) FROM h
  UNION ALL SELECT station_id, 'CAUTION', 'water_temp', (water_temp >= 8 AND water_temp < 10) OR (water_temp > 24 AND water_temp <= 28) FROM h
  UNION ALL SELECT station_id, 'CAUTION', 'salinity', salinity >= 15 AND salinity < 28 FROM h
  UNION ALL SELECT station_id, 'CAUTION', 'chlorophyll_20', chlorophyll > 20 FROM h
  UNION ALL SELECT station_id, 'CAUTION', 'chlorophyll_40', chlorophyll > 40 FROM h
)
SELECT station_id, tier, rule, count(*) AS hours FROM hits WHERE hit GROUP BY station_id, tier, rule
