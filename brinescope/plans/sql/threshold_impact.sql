-- Hours of each buoy and array station by their own label and the one that common thresholds give.
WITH own AS (
  SELECT h.station_id, l.safety_label AS own_label, h.dissolved_oxygen_mgl, h.ph, h.chlorophyll, NULL AS nitrate
  FROM ({hourly_readings}) h JOIN ({label_pier_hours}) l USING (station_id, hour)
  UNION ALL
  SELECT h.station_id, l.safety_label, h.dissolved_oxygen_mgl, h.ph, h.chlorophyll, h.nitrate
  FROM ({hourly_readings}) h JOIN ({label_upwelling_hours}) l USING (station_id, hour)
  UNION ALL
  SELECT station_id, safety_label, dissolved_oxygen_mgl, ph, chlorophyll, NULL FROM ({array_station_run})
),
rated AS (
  SELECT station_id, own_label, CASE
    WHEN dissolved_oxygen_mgl < 5 OR ph < 7 OR ph > 8.5 OR chlorophyll > 50 OR nitrate > 35 THEN 2
    WHEN dissolved_oxygen_mgl <= 6.5 OR ph <= 7.5 OR ph >= 8.3 OR chlorophyll >= 20 OR nitrate >= 25 THEN 1
    ELSE 0 END AS common_label
  FROM own
),
pairs AS (
  SELECT s.station_id, a.i AS own_label, b.i AS common_label
  FROM (SELECT DISTINCT station_id FROM own) s, range(3) a(i), range(3) b(i)
),
counts AS (
  SELECT p.station_id, p.own_label, p.common_label, count(r.station_id) AS hours
  FROM pairs p LEFT JOIN rated r USING (station_id, own_label, common_label)
  GROUP BY p.station_id, p.own_label, p.common_label
)
SELECT station_id, CAST(own_label AS INTEGER) AS own_label, CAST(common_label AS INTEGER) AS common_label, hours,
  100.0 * hours / sum(hours) OVER (PARTITION BY station_id) AS pct
FROM counts
