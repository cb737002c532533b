-- The strongest supported label correlation of every pier station, or ('N/A', 0) without one.
WITH best AS (
  SELECT station_id, feature, r,
    row_number() OVER (PARTITION BY station_id ORDER BY abs(r) DESC, feature) AS rk
  FROM ({supported_correlation})
)
SELECT s.station_id, coalesce(b.feature, 'N/A') AS feature, coalesce(b.r, 0.0) AS r
FROM stations s LEFT JOIN best b ON b.station_id = s.station_id AND b.rk = 1
WHERE s.profile = 'pier'
