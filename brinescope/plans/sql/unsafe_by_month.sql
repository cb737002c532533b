-- Share of CAUTION or DANGER hours by calendar month (years pooled) per pier station.
SELECT station_id, CAST(month(hour) AS INTEGER) AS month, count(*) AS hours,
  100.0 * count(*) FILTER (WHERE safety_label > 0) / count(*) AS unsafe_pct
FROM ({label_pier_hours}) GROUP BY station_id, month(hour)
