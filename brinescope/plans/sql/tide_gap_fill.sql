-- Hourly tide of campaign gauges; where a gauge was down, the prediction plus the departure interpolated in time.
WITH tide_responses AS (SELECT * FROM campaign_tide_responses),
heights AS (
  SELECT tide_station, product, time, date_trunc('hour', time) AS hour, tide_height
  FROM ({tide_download_ingest}) WHERE tide_height IS NOT NULL AND product IN ('predictions', 'water_level')
),
departures AS (
  SELECT o.tide_station, o.hour, avg(o.tide_height) - avg(p.tide_height) AS v
  FROM heights o JOIN heights p USING (tide_station, time)
  WHERE o.product = 'water_level' AND p.product = 'predictions' GROUP BY ALL
),
hours AS (
  SELECT tide_station, hour, avg(tide_height) FILTER (product = 'predictions') AS predicted,
    avg(tide_height) FILTER (product = 'water_level') AS level
  FROM heights GROUP BY ALL
),
near AS (
  SELECT h.*, m.v AS own, b.v AS low, a.v AS high, epoch(h.hour - b.hour) / nullif(epoch(a.hour - b.hour), 0) AS share
  FROM hours h
  LEFT JOIN departures m ON m.tide_station = h.tide_station AND m.hour = h.hour
  ASOF LEFT JOIN departures b ON b.tide_station = h.tide_station AND h.hour >= b.hour
  ASOF LEFT JOIN departures a ON a.tide_station = h.tide_station AND h.hour <= a.hour
),
filled AS (SELECT *, coalesce(own, low + (high - low) * share, low, high, 0) AS departure FROM near)
SELECT tide_station, hour, predicted, CASE WHEN predicted IS NOT NULL THEN departure END AS residual,
  coalesce(predicted + departure, level) AS tide_height, own IS NOT NULL OR predicted IS NULL AS measured
FROM filled
