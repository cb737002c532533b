-- Correlation matrix cut to the label plus the five features most correlated with it per pier
-- station, with a diagonal (r = 1, n = non-null rows) for every chosen variable.
WITH chosen AS (
  SELECT station_id, feature AS variable FROM ({top_absolute}) WHERE rank <= 5
  UNION ALL
  SELECT DISTINCT station_id, 'safety_label' FROM ({label_correlation})
),
rows AS ({pier_station_run}),
nn AS (
  FROM (SELECT station_id, water_temp, ph, dissolved_oxygen_pct, dissolved_oxygen_mgl, chlorophyll, salinity,
               conductivity, pressure, density, tide_height, CAST(safety_label AS DOUBLE) AS safety_label FROM rows)
  UNPIVOT INCLUDE NULLS (v FOR variable IN (water_temp, ph, dissolved_oxygen_pct, dissolved_oxygen_mgl, chlorophyll,
                                           salinity, conductivity, pressure, density, tide_height, safety_label))
),
counts AS (SELECT station_id, variable, count(v) AS n FROM nn GROUP BY station_id, variable),
m AS ({correlation_matrix})
SELECT m.station_id, m.a, m.b, m.n, m.r FROM m
JOIN chosen ca ON ca.station_id = m.station_id AND ca.variable = m.a
JOIN chosen cb ON cb.station_id = m.station_id AND cb.variable = m.b
UNION ALL
SELECT c.station_id, c.variable, c.variable, coalesce(n.n, 0), 1.0
FROM chosen c LEFT JOIN counts n ON n.station_id = c.station_id AND n.variable = c.variable
