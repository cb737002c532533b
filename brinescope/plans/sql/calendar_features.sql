-- Calendar parts (Monday = 0), flags and cyclic encodings of each pier station hour (UTC).
WITH c AS (
  SELECT station_id, hour, CAST(hour(hour) AS INTEGER) AS hour_of_day, CAST(isodow(hour) - 1 AS INTEGER) AS day_of_week,
    CAST(month(hour) AS INTEGER) AS month, CAST(dayofyear(hour) AS INTEGER) AS day_of_year
  FROM ({pier_hours})
)
SELECT station_id, hour, hour_of_day, day_of_week, month, day_of_year,
  CAST(day_of_week IN (5, 6) AS INTEGER) AS is_weekend,
  CAST(month BETWEEN 5 AND 10 AS INTEGER) AS is_wet_season,
  CAST(hour_of_day BETWEEN 7 AND 19 AS INTEGER) AS is_day,
  CAST(CASE WHEN month IN (12, 1, 2) THEN 0 WHEN month IN (3, 4, 5) THEN 1 WHEN month IN (6, 7, 8) THEN 2 ELSE 3 END AS INTEGER) AS season,
  sin(2 * pi() * hour_of_day / 24) AS hour_sin, cos(2 * pi() * hour_of_day / 24) AS hour_cos,
  sin(2 * pi() * day_of_week / 7) AS day_of_week_sin, cos(2 * pi() * day_of_week / 7) AS day_of_week_cos,
  sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
  sin(2 * pi() * day_of_year / 365) AS day_of_year_sin, cos(2 * pi() * day_of_year / 365) AS day_of_year_cos
FROM c
