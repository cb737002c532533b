-- Tide records parsed from saved service responses: the data array, else the predictions array,
-- of every valid body without an error object; one row per (gauge, product, time), taken from
-- the latest fetch (then the highest response id), with the gauge's name and position.
WITH good AS (
  SELECT response_id, tide_station, product, fetched_at,
    CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data')
         ELSE json_extract(body, '$.predictions') END AS records
  FROM tide_responses
  WHERE json_valid(body)
    AND json_extract(body, '$.error') IS NULL
    AND (json_type(body, '$.data') = 'ARRAY' OR json_type(body, '$.predictions') = 'ARRAY')
),
recs AS (
  SELECT response_id, tide_station, product, fetched_at,
    unnest(from_json(records, '[{"t": "VARCHAR", "v": "VARCHAR"}]')) AS rec
  FROM good
),
parsed AS (
  SELECT response_id, tide_station, product, fetched_at,
    try_strptime(rec.t, '%Y-%m-%d %H:%M') AS time,
    TRY_CAST(trim(rec.v) AS DOUBLE) AS v
  FROM recs
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY tide_station, product, time ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM parsed WHERE time IS NOT NULL
)
SELECT l.tide_station, l.product, l.time,
  CASE WHEN NOT isfinite(l.v) AND NOT isinf(l.v) THEN NULL ELSE l.v END AS tide_height,
  g.name AS station_name, g.latitude AS station_lat, g.longitude AS station_lon
FROM latest l JOIN tide_stations g ON g.tide_station = l.tide_station
WHERE l.rn = 1
