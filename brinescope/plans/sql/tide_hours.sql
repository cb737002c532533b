-- Mean tide height per gauge and UTC hour: exact repeated rows count once,
-- NULL and NaN heights are ignored.
SELECT tide_station, date_trunc('hour', time AT TIME ZONE 'UTC') AS hour, avg(tide_height) AS tide_height
FROM (
  SELECT DISTINCT tide_station, time, product, tide_height FROM tide_levels
  WHERE tide_height IS NOT NULL AND (isfinite(tide_height) OR isinf(tide_height))
)
GROUP BY tide_station, date_trunc('hour', time AT TIME ZONE 'UTC')
