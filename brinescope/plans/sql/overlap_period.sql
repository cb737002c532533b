-- Per reef station, the period covered by its water samples and both of its weather stations.
WITH w AS (SELECT station_id, min(time) AS lo, max(time) AS hi FROM ({parse_water_samples}) GROUP BY station_id),
o AS (SELECT weather_station, min(time) AS lo, max(time) AS hi FROM ({parse_weather_obs}) GROUP BY weather_station)
SELECT s.station_id, greatest(w.lo, p.lo, b.lo) AS start, least(w.hi, p.hi, b.hi) AS "end"
FROM stations s
JOIN w ON w.station_id = s.station_id
JOIN o p ON p.weather_station = s.weather_station
JOIN o b ON b.weather_station = s.backup_weather_station
WHERE s.profile = 'reef'
