-- Pier stations' hourly grid with the nine pier columns, the gauge's hourly tide
-- mean and the pier hazard label.
WITH tide AS ({tide_hours}),
h AS (
  SELECT hr.station_id, hr.hour, hr.water_temp, hr.ph, hr.dissolved_oxygen_pct, hr.dissolved_oxygen_mgl,
    hr.chlorophyll, hr.salinity, hr.conductivity, hr.pressure, hr.density, t.tide_height
  FROM ({hourly_readings}) hr
  JOIN stations s ON hr.station_id = s.station_id AND s.profile = 'pier'
  LEFT JOIN tide t ON t.tide_station = s.tide_station AND t.hour = hr.hour
),
lab AS ({label_pier_hours})
SELECT h.*, lab.safety_label FROM h JOIN lab ON lab.station_id = h.station_id AND lab.hour = h.hour
