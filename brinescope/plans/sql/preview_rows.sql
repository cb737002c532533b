-- The ten earliest hours of each pier station's labelled table.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY hour) AS rn FROM ({pier_station_run})
) WHERE rn <= 10
