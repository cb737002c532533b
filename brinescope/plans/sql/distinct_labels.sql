-- Number of distinct hazard classes seen at each pier station.
SELECT station_id, CAST(count(DISTINCT safety_label) AS BIGINT) AS classes
FROM ({label_pier_hours}) GROUP BY station_id
