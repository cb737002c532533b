-- Hazard label of each generic station hour from the cleaned table, with the after-rain turbidity
-- rule on rain summed over the row and the 23 before it.
WITH c AS (
  SELECT *, CASE WHEN count(rain_accumulation) OVER w > 0 THEN sum(rain_accumulation) OVER w END AS rain_cumulative_24h
  FROM ({generic_clean})
  WINDOW w AS (PARTITION BY station_id ORDER BY hour ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
)
SELECT station_id, hour,
  CAST(CASE
    WHEN coalesce(phycocyanin > 20, false) OR coalesce(dissolved_oxygen < 2, false)
      OR coalesce(ph < 6 OR ph > 9, false) OR coalesce(turbidity > 150, false) THEN 2
    WHEN coalesce(phycocyanin > 10 AND phycocyanin <= 20, false)
      OR coalesce(dissolved_oxygen >= 2 AND dissolved_oxygen < 5, false)
      OR coalesce(chlorophyll > 20, false)
      OR coalesce((ph >= 6 AND ph < 6.5) OR (ph > 8.5 AND ph <= 9), false)
      OR coalesce(turbidity > 50 AND turbidity <= 150, false)
      OR coalesce(nitrate > 10, false)
      OR coalesce(rain_cumulative_24h > 25 AND turbidity > 50, false) THEN 1
    ELSE 0 END AS INTEGER) AS safety_label
FROM c
