-- Row count, first and last hour, elapsed whole days and tide range per pier station.
SELECT station_id, count(*) AS hours, min(hour) AS first_hour, max(hour) AS last_hour,
  CAST(floor(date_diff('second', min(hour), max(hour)) / 86400) AS BIGINT) AS days,
  CAST(count(*) // 24 AS BIGINT) AS full_days,
  min(tide_height) AS tide_min, max(tide_height) AS tide_max
FROM ({pier_station_run}) GROUP BY station_id
