-- Up to fifteen strongest positive and five strongest negative supported label correlations per pier station.
WITH c AS ({supported_correlation}),
ranked AS (
  SELECT station_id, 'positive' AS sign, CAST(row_number() OVER (PARTITION BY station_id ORDER BY r DESC, feature) AS INTEGER) AS rank, feature, r
  FROM c WHERE r > 0
  UNION ALL
  SELECT station_id, 'negative', CAST(row_number() OVER (PARTITION BY station_id ORDER BY r ASC, feature) AS INTEGER), feature, r
  FROM c WHERE r < 0
)
SELECT * FROM ranked WHERE (sign = 'positive' AND rank <= 15) OR (sign = 'negative' AND rank <= 5)
