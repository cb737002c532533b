-- Hours and share of each hazard class per station of every profile.
WITH lab AS (
  SELECT station_id, safety_label FROM ({label_pier_hours})
  UNION ALL SELECT station_id, safety_label FROM ({label_upwelling_hours})
  UNION ALL SELECT station_id, safety_label FROM ({array_station_run})
)
SELECT l.station_id, s.site, s.profile, count(*) AS total_hours,
  count(*) FILTER (WHERE safety_label = 0) AS safe_hours,
  count(*) FILTER (WHERE safety_label = 1) AS caution_hours,
  count(*) FILTER (WHERE safety_label = 2) AS danger_hours,
  100.0 * count(*) FILTER (WHERE safety_label = 0) / count(*) AS safe_pct,
  100.0 * count(*) FILTER (WHERE safety_label = 1) / count(*) AS caution_pct,
  100.0 * count(*) FILTER (WHERE safety_label = 2) / count(*) AS danger_pct
FROM lab l JOIN stations s ON s.station_id = l.station_id
GROUP BY l.station_id, s.site, s.profile
