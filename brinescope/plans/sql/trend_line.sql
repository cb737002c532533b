-- Smoothed trend of each pier parameter: a 24-row mean on the hourly grid (stations with more than
-- 24 rows) and a 168-row mean over the parameter's non-missing hours (more than 168 of them).
WITH long AS (
  SELECT station_id, 'water_temp' AS parameter, hour, water_temp AS v, count(*) OVER (PARTITION BY station_id) AS rows_n FROM ({pier_hours}) UNION ALL
  SELECT station_id, 'ph' AS parameter, hour, ph AS v, count(*) OVER (PARTITION BY station_id) AS rows_n FROM ({pier_hours}) UNION ALL
  SELECT station_id, 'dissolved_oxygen_pct' AS parameter, hour, dissolved_oxygen_pct AS v, count(*) OVER (PARTITION BY station_id) AS rows_n FROM ({pier_hours}) UNION ALL
  SELECT station_id, 'dissolved_oxygen_mgl' AS parameter, hour, dissolved_oxygen_mgl AS v, count(*) OVER (PARTITION BY station_id) AS rows_n FROM ({pier_hours}) UNION ALL
  SELECT station_id, 'chlorophyll' AS parameter, hour, chlorophyll AS v, count(*) OVER (PARTITION BY station_id) AS rows_n FROM ({pier_hours}) UNION ALL
  SELECT station_id, 'salinity' AS parameter, hour, salinity AS v, count(*) OVER (PARTITION BY station_id) AS rows_n FROM ({pier_hours}) UNION ALL
  SELECT station_id, 'conductivity' AS parameter, hour, conductivity AS v, count(*) OVER (PARTITION BY station_id) AS rows_n FROM ({pier_hours}) UNION ALL
  SELECT station_id, 'pressure' AS parameter, hour, pressure AS v, count(*) OVER (PARTITION BY station_id) AS rows_n FROM ({pier_hours}) UNION ALL
  SELECT station_id, 'density' AS parameter, hour, density AS v, count(*) OVER (PARTITION BY station_id) AS rows_n FROM ({pier_hours})
),
grid AS (
  SELECT station_id, parameter, hour,
    CASE WHEN rows_n > 24 THEN avg(v) OVER (PARTITION BY station_id, parameter ORDER BY hour
      ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) END AS trend_24h
  FROM long
),
kept AS (
  SELECT station_id, parameter, hour,
    CASE WHEN count(*) OVER (PARTITION BY station_id, parameter) > 168 THEN avg(v) OVER (PARTITION BY station_id, parameter
      ORDER BY hour ROWS BETWEEN 167 PRECEDING AND CURRENT ROW) END AS trend_168h
  FROM long WHERE v IS NOT NULL
)
SELECT g.station_id, g.parameter, g.hour, g.trend_24h, k.trend_168h
FROM grid g LEFT JOIN kept k ON k.station_id = g.station_id AND k.parameter = g.parameter AND k.hour = g.hour
