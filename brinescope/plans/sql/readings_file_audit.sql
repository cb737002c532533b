-- Per raw source file: rows, rows repeating an instant already seen earlier in
-- (source_file, line_no) order, late rows, flag cells of 4 or 9, time span.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, time ORDER BY source_file, line_no) AS rn
  FROM readings
)
SELECT source_file, count(*) AS rows,
  count(*) FILTER (WHERE rn > 1) AS repeated_rows,
  count(*) FILTER (WHERE received_at > time + INTERVAL 24 HOUR) AS late_rows,
  CAST(sum(CAST(coalesce(water_temp_qc IN (4, 9), false) AS INTEGER) + CAST(coalesce(ph_qc IN (4, 9), false) AS INTEGER)
    + CAST(coalesce(do_pct_qc IN (4, 9), false) AS INTEGER) + CAST(coalesce(do_mgl_qc IN (4, 9), false) AS INTEGER)
    + CAST(coalesce(chlorophyll_qc IN (4, 9), false) AS INTEGER) + CAST(coalesce(salinity_qc IN (4, 9), false) AS INTEGER)
    + CAST(coalesce(nitrate_qc IN (4, 9), false) AS INTEGER)) AS BIGINT) AS flagged_values,
  min(time) AT TIME ZONE 'UTC' AS first_time, max(time) AT TIME ZONE 'UTC' AS last_time
FROM r GROUP BY source_file
