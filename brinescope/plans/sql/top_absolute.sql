-- The fifteen strongest label correlations by absolute value per pier station, sign kept.
WITH ranked AS (
  SELECT station_id, CAST(row_number() OVER (PARTITION BY station_id ORDER BY abs(r) DESC, feature) AS INTEGER) AS rank,
    feature, r
  FROM ({label_correlation}) WHERE r IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 15
