-- Share of each pier station's hourly rows that carry a tide value.
SELECT station_id, count(*) AS hours, count(tide_height) AS tide_hours,
  100.0 * count(tide_height) / count(*) AS tide_pct
FROM ({pier_station_run}) GROUP BY station_id
