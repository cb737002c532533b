-- Hours and share of each hazard class per pier station; all three classes listed.
WITH lab AS ({label_pier_hours}),
tot AS (SELECT station_id, count(*) AS total FROM lab GROUP BY station_id),
cls AS (SELECT * FROM (VALUES (0, 'SAFE'), (1, 'CAUTION'), (2, 'DANGER')) v(safety_label, label_name)),
cnt AS (SELECT station_id, safety_label, count(*) AS hours FROM lab GROUP BY station_id, safety_label)
SELECT t.station_id, CAST(c.safety_label AS INTEGER) AS safety_label, c.label_name,
  CAST(coalesce(n.hours, 0) AS BIGINT) AS hours,
  100.0 * coalesce(n.hours, 0) / t.total AS pct
FROM tot t CROSS JOIN cls c
LEFT JOIN cnt n ON n.station_id = t.station_id AND n.safety_label = c.safety_label
