-- Upwelling stations' hourly grid with the twelve upwelling columns and the upwelling hazard label.
WITH lab AS ({label_upwelling_hours})
SELECT u.station_id, u.hour, u.water_temp, u.ph, u.dissolved_oxygen_pct, u.dissolved_oxygen_umol, u.nitrate, u.salinity,
  u.conductivity, u.fluorescence, u.transmissivity, u.beam_attenuation, u.tide_height, u.pco2, l.safety_label
FROM ({upwelling_hours}) u JOIN lab l ON l.station_id = u.station_id AND l.hour = u.hour
