-- Balanced class weights per pier station from its training hours: n / (classes present * count).
WITH s AS (
  SELECT r.station_id, r.safety_label, t.split
  FROM ({pier_station_run}) r JOIN ({temporal_split}) t ON t.station_id = r.station_id AND t.hour = r.hour
),
c AS (SELECT station_id, safety_label, count(*) AS count FROM s WHERE split = 'train' GROUP BY station_id, safety_label)
SELECT station_id, safety_label, count,
  sum(count) OVER (PARTITION BY station_id) / (count(*) OVER (PARTITION BY station_id) * count) AS weight
FROM c
