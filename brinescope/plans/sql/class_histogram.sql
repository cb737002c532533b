-- Thirty equal-width bins of each pier parameter within each hazard class, over that group's own
-- value range (a constant group spans value +- 0.5, so its value starts bin 15); bin k holds
-- lo + k*w <= v < lo + (k+1)*w and the last bin also holds the maximum.  Empty bins are listed.
WITH lab AS ({label_pier_hours}),
h AS (
  SELECT p.*, l.safety_label FROM ({pier_hours}) p JOIN lab l ON l.station_id = p.station_id AND l.hour = p.hour
),
long AS (
  FROM (SELECT station_id, safety_label, water_temp, ph, dissolved_oxygen_pct, dissolved_oxygen_mgl, chlorophyll,
               salinity, conductivity, pressure, density FROM h)
  UNPIVOT (v FOR parameter IN (water_temp, ph, dissolved_oxygen_pct, dissolved_oxygen_mgl, chlorophyll, salinity,
                               conductivity, pressure, density))
),
bounds AS (
  SELECT station_id, parameter, safety_label, count(*) AS total, min(v) = max(v) AS const,
    CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
    CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM long GROUP BY station_id, parameter, safety_label
),
b AS (SELECT *, (hi - lo) / 30 AS w FROM bounds),
est AS (
  SELECT l.station_id, l.parameter, l.safety_label, l.v, b.lo, b.w, b.const,
    CAST(floor((l.v - b.lo) / b.w) AS INTEGER) AS k0
  FROM long l JOIN b ON b.station_id = l.station_id AND b.parameter = l.parameter AND b.safety_label = l.safety_label
),
placed AS (
  SELECT station_id, parameter, safety_label,
    CASE WHEN const THEN 15
         ELSE least(29, greatest(0, CASE WHEN lo + k0 * w > v THEN k0 - 1 WHEN lo + (k0 + 1) * w <= v THEN k0 + 1
                                         ELSE k0 END)) END AS bin
  FROM est
),
counts AS (SELECT station_id, parameter, safety_label, bin, count(*) AS n FROM placed GROUP BY ALL),
grid AS (SELECT b.*, unnest(range(0, 30)) AS bin FROM b)
SELECT g.station_id, g.parameter, CAST(g.safety_label AS INTEGER) AS safety_label, CAST(g.bin AS INTEGER) AS bin,
  g.lo + g.bin * g.w AS bin_lo, g.lo + g.bin * g.w + g.w AS bin_hi,
  CAST(coalesce(c.n, 0) AS BIGINT) AS count, coalesce(c.n, 0) / (g.total * g.w) AS density
FROM grid g LEFT JOIN counts c
  ON c.station_id = g.station_id AND c.parameter = g.parameter AND c.safety_label = g.safety_label AND c.bin = g.bin
