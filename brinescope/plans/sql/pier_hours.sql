-- Hourly grid rows of pier stations.
SELECT hr.* FROM ({hourly_readings}) hr
JOIN stations s ON hr.station_id = s.station_id WHERE s.profile = 'pier'
