-- Tide state at upwelling stations: change, flooding or ebbing, level against the station's mean and
-- exact quartiles, and tide interactions.
WITH h AS ({upwelling_hours}),
q AS (
  SELECT station_id, avg(tide_height) AS m, quantile_cont(tide_height, 0.25) AS q1, quantile_cont(tide_height, 0.75) AS q3
  FROM h GROUP BY station_id
),
d AS (
  SELECT h.*, h.tide_height - lag(h.tide_height) OVER (PARTITION BY h.station_id ORDER BY h.hour) AS tide_change,
    q.m, q.q1, q.q3
  FROM h JOIN q ON q.station_id = h.station_id
)
SELECT station_id, hour, tide_change,
  CAST(coalesce(tide_change > 0, false) AS INTEGER) AS is_flooding,
  CAST(coalesce(tide_change < 0, false) AS INTEGER) AS is_ebbing,
  tide_height - m AS tide_above_mean,
  CAST(coalesce(tide_height < q1, false) AS INTEGER) AS is_low_tide,
  CAST(coalesce(tide_height > q3, false) AS INTEGER) AS is_high_tide,
  tide_height * water_temp AS tide_temp_interaction,
  tide_height * nitrate AS tide_nitrate_interaction
FROM d
