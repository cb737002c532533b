-- Share of CAUTION or DANGER hours by UTC hour of day per pier station.
SELECT station_id, CAST(hour(hour) AS INTEGER) AS hour_of_day, count(*) AS hours,
  100.0 * count(*) FILTER (WHERE safety_label > 0) / count(*) AS unsafe_pct
FROM ({label_pier_hours}) GROUP BY station_id, hour(hour)
