-- Time split of each pier station's feature rows: the first floor(0.8 n) hours train, the rest test.
SELECT station_id, hour,
  CASE WHEN row_number() OVER (PARTITION BY station_id ORDER BY hour) <= floor(0.8 * count(*) OVER (PARTITION BY station_id))
       THEN 'train' ELSE 'test' END AS split
FROM ({pier_station_run})
