-- Pier station hours beyond simple alert thresholds, and rainy hours, their share and total rain
-- at reef stations.
WITH pier AS ({pier_hours}),
reef AS ({backup_weather_fill}),
p AS (
  SELECT station_id,
    count(*) FILTER (WHERE chlorophyll > 20) AS chlorophyll_over_20,
    count(*) FILTER (WHERE salinity < 28) AS salinity_under_28,
    count(*) FILTER (WHERE dissolved_oxygen_pct < 50) AS do_pct_under_50
  FROM pier GROUP BY station_id
),
r AS (
  SELECT station_id, count(*) FILTER (WHERE rain_accumulation > 0) AS rainy_hours, count(*) AS hours,
    sum(rain_accumulation) AS rain_total
  FROM reef GROUP BY station_id
)
SELECT station_id, 'chlorophyll_over_20' AS metric, CAST(chlorophyll_over_20 AS DOUBLE) AS value FROM p
UNION ALL SELECT station_id, 'salinity_under_28', CAST(salinity_under_28 AS DOUBLE) FROM p
UNION ALL SELECT station_id, 'do_pct_under_50', CAST(do_pct_under_50 AS DOUBLE) FROM p
UNION ALL SELECT station_id, 'rainy_hours', CAST(rainy_hours AS DOUBLE) FROM r
UNION ALL SELECT station_id, 'rainy_pct', 100.0 * rainy_hours / hours FROM r
UNION ALL SELECT station_id, 'rain_total', rain_total FROM r
