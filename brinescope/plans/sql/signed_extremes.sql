-- The five most positive and five most negative label correlations per pier station.
WITH c AS (SELECT * FROM ({label_correlation}) WHERE r IS NOT NULL),
ranked AS (
  SELECT station_id, 'top' AS side, CAST(row_number() OVER (PARTITION BY station_id ORDER BY r DESC, feature) AS INTEGER) AS rank, feature, r FROM c
  UNION ALL
  SELECT station_id, 'bottom', CAST(row_number() OVER (PARTITION BY station_id ORDER BY r ASC, feature) AS INTEGER), feature, r FROM c
)
SELECT * FROM ranked WHERE rank <= 5
