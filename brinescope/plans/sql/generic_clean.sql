-- Cleaned generic table: every numeric column interpolated by row position (edges take the
-- nearest value); values more than 4 sample standard deviations from the station mean set to NULL
-- and interpolated again; values clipped to physical bounds; calendar columns added (Monday = 0).
WITH m AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY hour) AS pos FROM ({merge_sources})),
n1 AS (
  SELECT station_id, hour, pos, water_temp, ph, dissolved_oxygen, chlorophyll, phycocyanin, turbidity, nitrate, barometric_pressure, wind_dir_avg, wind_speed_avg, wind_speed_max, air_temp, rain_accumulation, rain_intensity, rain_peak_intensity, water_level, solar_radiation, humidity, cloud_cover, dew_point, precip_intensity, precip_probability, pressure_sea_level, pressure_surface, temperature, temperature_apparent, uv_index, wind_direction, wind_speed, tide_height,
    max(CASE WHEN water_temp IS NOT NULL THEN pos END) OVER before AS water_temp_pp, last_value(water_temp IGNORE NULLS) OVER before AS water_temp_pv, min(CASE WHEN water_temp IS NOT NULL THEN pos END) OVER after AS water_temp_np, first_value(water_temp IGNORE NULLS) OVER after AS water_temp_nv,
    max(CASE WHEN ph IS NOT NULL THEN pos END) OVER before AS ph_pp, last_value(ph IGNORE NULLS) OVER before AS ph_pv, min(CASE WHEN ph IS NOT NULL THEN pos END) OVER after AS ph_np, first_value(ph IGNORE NULLS) OVER after AS ph_nv,
    max(CASE WHEN dissolved_oxygen IS NOT NULL THEN pos END) OVER before AS dissolved_oxygen_pp, last_value(dissolved_oxygen IGNORE NULLS) OVER before AS dissolved_oxygen_pv, min(CASE WHEN dissolved_oxygen IS NOT NULL THEN pos END) OVER after AS dissolved_oxygen_np, first_value(dissolved_oxygen IGNORE NULLS) OVER after AS dissolved_oxygen_nv,
    max(CASE WHEN chlorophyll IS NOT NULL THEN pos END) OVER before AS chlorophyll_pp, last_value(chlorophyll IGNORE NULLS) OVER before AS chlorophyll_pv, min(CASE WHEN chlorophyll IS NOT NULL THEN pos END) OVER after AS chlorophyll_np, first_value(chlorophyll IGNORE NULLS) OVER after AS chlorophyll_nv,
    max(CASE WHEN phycocyanin IS NOT NULL THEN pos END) OVER before AS phycocyanin_pp, last_value(phycocyanin IGNORE NULLS) OVER before AS phycocyanin_pv, min(CASE WHEN phycocyanin IS NOT NULL THEN pos END) OVER after AS phycocyanin_np, first_value(phycocyanin IGNORE NULLS) OVER after AS phycocyanin_nv,
    max(CASE WHEN turbidity IS NOT NULL THEN pos END) OVER before AS turbidity_pp, last_value(turbidity IGNORE NULLS) OVER before AS turbidity_pv, min(CASE WHEN turbidity IS NOT NULL THEN pos END) OVER after AS turbidity_np, first_value(turbidity IGNORE NULLS) OVER after AS turbidity_nv,
    max(CASE WHEN nitrate IS NOT NULL THEN pos END) OVER before AS nitrate_pp, last_value(nitrate IGNORE NULLS) OVER before AS nitrate_pv, min(CASE WHEN nitrate IS NOT NULL THEN pos END) OVER after AS nitrate_np, first_value(nitrate IGNORE NULLS) OVER after AS nitrate_nv,
    max(CASE WHEN barometric_pressure IS NOT NULL THEN pos END) OVER before AS barometric_pressure_pp, last_value(barometric_pressure IGNORE NULLS) OVER before AS barometric_pressure_pv, min(CASE WHEN barometric_pressure IS NOT NULL THEN pos END) OVER after AS barometric_pressure_np, first_value(barometric_pressure IGNORE NULLS) OVER after AS barometric_pressure_nv,
    max(CASE WHEN wind_dir_avg IS NOT NULL THEN pos END) OVER before AS wind_dir_avg_pp, last_value(wind_dir_avg IGNORE NULLS) OVER before AS wind_dir_avg_pv, min(CASE WHEN wind_dir_avg IS NOT NULL THEN pos END) OVER after AS wind_dir_avg_np, first_value(wind_dir_avg IGNORE NULLS) OVER after AS wind_dir_avg_nv,
    max(CASE WHEN wind_speed_avg IS NOT NULL THEN pos END) OVER before AS wind_speed_avg_pp, last_value(wind_speed_avg IGNORE NULLS) OVER before AS wind_speed_avg_pv, min(CASE WHEN wind_speed_avg IS NOT NULL THEN pos END) OVER after AS wind_speed_avg_np, first_value(wind_speed_avg IGNORE NULLS) OVER after AS wind_speed_avg_nv,
    max(CASE WHEN wind_speed_max IS NOT NULL THEN pos END) OVER before AS wind_speed_max_pp, last_value(wind_speed_max IGNORE NULLS) OVER before AS wind_speed_max_pv, min(CASE WHEN wind_speed_max IS NOT NULL THEN pos END) OVER after AS wind_speed_max_np, first_value(wind_speed_max IGNORE NULLS) OVER after AS wind_speed_max_nv,
    max(CASE WHEN air_temp IS NOT NULL THEN pos END) OVER before AS air_temp_pp, last_value(air_temp IGNORE NULLS) OVER before AS air_temp_pv, min(CASE WHEN air_temp IS NOT NULL THEN pos END) OVER after AS air_temp_np, first_value(air_temp IGNORE NULLS) OVER after AS air_temp_nv,
    max(CASE WHEN rain_accumulation IS NOT NULL THEN pos END) OVER before AS rain_accumulation_pp, last_value(rain_accumulation IGNORE NULLS) OVER before AS rain_accumulation_pv, min(CASE WHEN rain_accumulation IS NOT NULL THEN pos END) OVER after AS rain_accumulation_np, first_value(rain_accumulation IGNORE NULLS) OVER after AS rain_accumulation_nv,
    max(CASE WHEN rain_intensity IS NOT NULL THEN pos END) OVER before AS rain_intensity_pp, last_value(rain_intensity IGNORE NULLS) OVER before AS rain_intensity_pv, min(CASE WHEN rain_intensity IS NOT NULL THEN pos END) OVER after AS rain_intensity_np, first_value(rain_intensity IGNORE NULLS) OVER after AS rain_intensity_nv,
    max(CASE WHEN rain_peak_intensity IS NOT NULL THEN pos END) OVER before AS rain_peak_intensity_pp, last_value(rain_peak_intensity IGNORE NULLS) OVER before AS rain_peak_intensity_pv, min(CASE WHEN rain_peak_intensity IS NOT NULL THEN pos END) OVER after AS rain_peak_intensity_np, first_value(rain_peak_intensity IGNORE NULLS) OVER after AS rain_peak_intensity_nv,
    max(CASE WHEN water_level IS NOT NULL THEN pos END) OVER before AS water_level_pp, last_value(water_level IGNORE NULLS) OVER before AS water_level_pv, min(CASE WHEN water_level IS NOT NULL THEN pos END) OVER after AS water_level_np, first_value(water_level IGNORE NULLS) OVER after AS water_level_nv,
    max(CASE WHEN solar_radiation IS NOT NULL THEN pos END) OVER before AS solar_radiation_pp, last_value(solar_radiation IGNORE NULLS) OVER before AS solar_radiation_pv, min(CASE WHEN solar_radiation IS NOT NULL THEN pos END) OVER after AS solar_radiation_np, first_value(solar_radiation IGNORE NULLS) OVER after AS solar_radiation_nv,
    max(CASE WHEN humidity IS NOT NULL THEN pos END) OVER before AS humidity_pp, last_value(humidity IGNORE NULLS) OVER before AS humidity_pv, min(CASE WHEN humidity IS NOT NULL THEN pos END) OVER after AS humidity_np, first_value(humidity IGNORE NULLS) OVER after AS humidity_nv,
    max(CASE WHEN cloud_cover IS NOT NULL THEN pos END) OVER before AS cloud_cover_pp, last_value(cloud_cover IGNORE NULLS) OVER before AS cloud_cover_pv, min(CASE WHEN cloud_cover IS NOT NULL THEN pos END) OVER after AS cloud_cover_np, first_value(cloud_cover IGNORE NULLS) OVER after AS cloud_cover_nv,
    max(CASE WHEN dew_point IS NOT NULL THEN pos END) OVER before AS dew_point_pp, last_value(dew_point IGNORE NULLS) OVER before AS dew_point_pv, min(CASE WHEN dew_point IS NOT NULL THEN pos END) OVER after AS dew_point_np, first_value(dew_point IGNORE NULLS) OVER after AS dew_point_nv,
    max(CASE WHEN precip_intensity IS NOT NULL THEN pos END) OVER before AS precip_intensity_pp, last_value(precip_intensity IGNORE NULLS) OVER before AS precip_intensity_pv, min(CASE WHEN precip_intensity IS NOT NULL THEN pos END) OVER after AS precip_intensity_np, first_value(precip_intensity IGNORE NULLS) OVER after AS precip_intensity_nv,
    max(CASE WHEN precip_probability IS NOT NULL THEN pos END) OVER before AS precip_probability_pp, last_value(precip_probability IGNORE NULLS) OVER before AS precip_probability_pv, min(CASE WHEN precip_probability IS NOT NULL THEN pos END) OVER after AS precip_probability_np, first_value(precip_probability IGNORE NULLS) OVER after AS precip_probability_nv,
    max(CASE WHEN pressure_sea_level IS NOT NULL THEN pos END) OVER before AS pressure_sea_level_pp, last_value(pressure_sea_level IGNORE NULLS) OVER before AS pressure_sea_level_pv, min(CASE WHEN pressure_sea_level IS NOT NULL THEN pos END) OVER after AS pressure_sea_level_np, first_value(pressure_sea_level IGNORE NULLS) OVER after AS pressure_sea_level_nv,
    max(CASE WHEN pressure_surface IS NOT NULL THEN pos END) OVER before AS pressure_surface_pp, last_value(pressure_surface IGNORE NULLS) OVER before AS pressure_surface_pv, min(CASE WHEN pressure_surface IS NOT NULL THEN pos END) OVER after AS pressure_surface_np, first_value(pressure_surface IGNORE NULLS) OVER after AS pressure_surface_nv,
    max(CASE WHEN temperature IS NOT NULL THEN pos END) OVER before AS temperature_pp, last_value(temperature IGNORE NULLS) OVER before AS temperature_pv, min(CASE WHEN temperature IS NOT NULL THEN pos END) OVER after AS temperature_np, first_value(temperature IGNORE NULLS) OVER after AS temperature_nv,
    max(CASE WHEN temperature_apparent IS NOT NULL THEN pos END) OVER before AS temperature_apparent_pp, last_value(temperature_apparent IGNORE NULLS) OVER before AS temperature_apparent_pv, min(CASE WHEN temperature_apparent IS NOT NULL THEN pos END) OVER after AS temperature_apparent_np, first_value(temperature_apparent IGNORE NULLS) OVER after AS temperature_apparent_nv,
    max(CASE WHEN uv_index IS NOT NULL THEN pos END) OVER before AS uv_index_pp, last_value(uv_index IGNORE NULLS) OVER before AS uv_index_pv, min(CASE WHEN uv_index IS NOT NULL THEN pos END) OVER after AS uv_index_np, first_value(uv_index IGNORE NULLS) OVER after AS uv_index_nv,
    max(CASE WHEN wind_direction IS NOT NULL THEN pos END) OVER before AS wind_direction_pp, last_value(wind_direction IGNORE NULLS) OVER before AS wind_direction_pv, min(CASE WHEN wind_direction IS NOT NULL THEN pos END) OVER after AS wind_direction_np, first_value(wind_direction IGNORE NULLS) OVER after AS wind_direction_nv,
    max(CASE WHEN wind_speed IS NOT NULL THEN pos END) OVER before AS wind_speed_pp, last_value(wind_speed IGNORE NULLS) OVER before AS wind_speed_pv, min(CASE WHEN wind_speed IS NOT NULL THEN pos END) OVER after AS wind_speed_np, first_value(wind_speed IGNORE NULLS) OVER after AS wind_speed_nv,
    max(CASE WHEN tide_height IS NOT NULL THEN pos END) OVER before AS tide_height_pp, last_value(tide_height IGNORE NULLS) OVER before AS tide_height_pv, min(CASE WHEN tide_height IS NOT NULL THEN pos END) OVER after AS tide_height_np, first_value(tide_height IGNORE NULLS) OVER after AS tide_height_nv
  FROM m
  WINDOW before AS (PARTITION BY station_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         after AS (PARTITION BY station_id ORDER BY hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
i1 AS (
  SELECT station_id, hour, pos,
    CASE WHEN water_temp IS NOT NULL THEN water_temp WHEN water_temp_pp IS NOT NULL AND water_temp_np IS NOT NULL THEN water_temp_pv + (pos - water_temp_pp) / (water_temp_np - water_temp_pp) * (water_temp_nv - water_temp_pv) ELSE coalesce(water_temp_pv, water_temp_nv) END AS water_temp,
    CASE WHEN ph IS NOT NULL THEN ph WHEN ph_pp IS NOT NULL AND ph_np IS NOT NULL THEN ph_pv + (pos - ph_pp) / (ph_np - ph_pp) * (ph_nv - ph_pv) ELSE coalesce(ph_pv, ph_nv) END AS ph,
    CASE WHEN dissolved_oxygen IS NOT NULL THEN dissolved_oxygen WHEN dissolved_oxygen_pp IS NOT NULL AND dissolved_oxygen_np IS NOT NULL THEN dissolved_oxygen_pv + (pos - dissolved_oxygen_pp) / (dissolved_oxygen_np - dissolved_oxygen_pp) * (dissolved_oxygen_nv - dissolved_oxygen_pv) ELSE coalesce(dissolved_oxygen_pv, dissolved_oxygen_nv) END AS dissolved_oxygen,
    CASE WHEN chlorophyll IS NOT NULL THEN chlorophyll WHEN chlorophyll_pp IS NOT NULL AND chlorophyll_np IS NOT NULL THEN chlorophyll_pv + (pos - chlorophyll_pp) / (chlorophyll_np - chlorophyll_pp) * (chlorophyll_nv - chlorophyll_pv) ELSE coalesce(chlorophyll_pv, chlorophyll_nv) END AS chlorophyll,
    CASE WHEN phycocyanin IS NOT NULL THEN phycocyanin WHEN phycocyanin_pp IS NOT NULL AND phycocyanin_np IS NOT NULL THEN phycocyanin_pv + (pos - phycocyanin_pp) / (phycocyanin_np - phycocyanin_pp) * (phycocyanin_nv - phycocyanin_pv) ELSE coalesce(phycocyanin_pv, phycocyanin_nv) END AS phycocyanin,
    CASE WHEN turbidity IS NOT NULL THEN turbidity WHEN turbidity_pp IS NOT NULL AND turbidity_np IS NOT NULL THEN turbidity_pv + (pos - turbidity_pp) / (turbidity_np - turbidity_pp) * (turbidity_nv - turbidity_pv) ELSE coalesce(turbidity_pv, turbidity_nv) END AS turbidity,
    CASE WHEN nitrate IS NOT NULL THEN nitrate WHEN nitrate_pp IS NOT NULL AND nitrate_np IS NOT NULL THEN nitrate_pv + (pos - nitrate_pp) / (nitrate_np - nitrate_pp) * (nitrate_nv - nitrate_pv) ELSE coalesce(nitrate_pv, nitrate_nv) END AS nitrate,
    CASE WHEN barometric_pressure IS NOT NULL THEN barometric_pressure WHEN barometric_pressure_pp IS NOT NULL AND barometric_pressure_np IS NOT NULL THEN barometric_pressure_pv + (pos - barometric_pressure_pp) / (barometric_pressure_np - barometric_pressure_pp) * (barometric_pressure_nv - barometric_pressure_pv) ELSE coalesce(barometric_pressure_pv, barometric_pressure_nv) END AS barometric_pressure,
    CASE WHEN wind_dir_avg IS NOT NULL THEN wind_dir_avg WHEN wind_dir_avg_pp IS NOT NULL AND wind_dir_avg_np IS NOT NULL THEN wind_dir_avg_pv + (pos - wind_dir_avg_pp) / (wind_dir_avg_np - wind_dir_avg_pp) * (wind_dir_avg_nv - wind_dir_avg_pv) ELSE coalesce(wind_dir_avg_pv, wind_dir_avg_nv) END AS wind_dir_avg,
    CASE WHEN wind_speed_avg IS NOT NULL THEN wind_speed_avg WHEN wind_speed_avg_pp IS NOT NULL AND wind_speed_avg_np IS NOT NULL THEN wind_speed_avg_pv + (pos - wind_speed_avg_pp) / (wind_speed_avg_np - wind_speed_avg_pp) * (wind_speed_avg_nv - wind_speed_avg_pv) ELSE coalesce(wind_speed_avg_pv, wind_speed_avg_nv) END AS wind_speed_avg,
    CASE WHEN wind_speed_max IS NOT NULL THEN wind_speed_max WHEN wind_speed_max_pp IS NOT NULL AND wind_speed_max_np IS NOT NULL THEN wind_speed_max_pv + (pos - wind_speed_max_pp) / (wind_speed_max_np - wind_speed_max_pp) * (wind_speed_max_nv - wind_speed_max_pv) ELSE coalesce(wind_speed_max_pv, wind_speed_max_nv) END AS wind_speed_max,
    CASE WHEN air_temp IS NOT NULL THEN air_temp WHEN air_temp_pp IS NOT NULL AND air_temp_np IS NOT NULL THEN air_temp_pv + (pos - air_temp_pp) / (air_temp_np - air_temp_pp) * (air_temp_nv - air_temp_pv) ELSE coalesce(air_temp_pv, air_temp_nv) END AS air_temp,
    CASE WHEN rain_accumulation IS NOT NULL THEN rain_accumulation WHEN rain_accumulation_pp IS NOT NULL AND rain_accumulation_np IS NOT NULL THEN rain_accumulation_pv + (pos - rain_accumulation_pp) / (rain_accumulation_np - rain_accumulation_pp) * (rain_accumulation_nv - rain_accumulation_pv) ELSE coalesce(rain_accumulation_pv, rain_accumulation_nv) END AS rain_accumulation,
    CASE WHEN rain_intensity IS NOT NULL THEN rain_intensity WHEN rain_intensity_pp IS NOT NULL AND rain_intensity_np IS NOT NULL THEN rain_intensity_pv + (pos - rain_intensity_pp) / (rain_intensity_np - rain_intensity_pp) * (rain_intensity_nv - rain_intensity_pv) ELSE coalesce(rain_intensity_pv, rain_intensity_nv) END AS rain_intensity,
    CASE WHEN rain_peak_intensity IS NOT NULL THEN rain_peak_intensity WHEN rain_peak_intensity_pp IS NOT NULL AND rain_peak_intensity_np IS NOT NULL THEN rain_peak_intensity_pv + (pos - rain_peak_intensity_pp) / (rain_peak_intensity_np - rain_peak_intensity_pp) * (rain_peak_intensity_nv - rain_peak_intensity_pv) ELSE coalesce(rain_peak_intensity_pv, rain_peak_intensity_nv) END AS rain_peak_intensity,
    CASE WHEN water_level IS NOT NULL THEN water_level WHEN water_level_pp IS NOT NULL AND water_level_np IS NOT NULL THEN water_level_pv + (pos - water_level_pp) / (water_level_np - water_level_pp) * (water_level_nv - water_level_pv) ELSE coalesce(water_level_pv, water_level_nv) END AS water_level,
    CASE WHEN solar_radiation IS NOT NULL THEN solar_radiation WHEN solar_radiation_pp IS NOT NULL AND solar_radiation_np IS NOT NULL THEN solar_radiation_pv + (pos - solar_radiation_pp) / (solar_radiation_np - solar_radiation_pp) * (solar_radiation_nv - solar_radiation_pv) ELSE coalesce(solar_radiation_pv, solar_radiation_nv) END AS solar_radiation,
    CASE WHEN humidity IS NOT NULL THEN humidity WHEN humidity_pp IS NOT NULL AND humidity_np IS NOT NULL THEN humidity_pv + (pos - humidity_pp) / (humidity_np - humidity_pp) * (humidity_nv - humidity_pv) ELSE coalesce(humidity_pv, humidity_nv) END AS humidity,
    CASE WHEN cloud_cover IS NOT NULL THEN cloud_cover WHEN cloud_cover_pp IS NOT NULL AND cloud_cover_np IS NOT NULL THEN cloud_cover_pv + (pos - cloud_cover_pp) / (cloud_cover_np - cloud_cover_pp) * (cloud_cover_nv - cloud_cover_pv) ELSE coalesce(cloud_cover_pv, cloud_cover_nv) END AS cloud_cover,
    CASE WHEN dew_point IS NOT NULL THEN dew_point WHEN dew_point_pp IS NOT NULL AND dew_point_np IS NOT NULL THEN dew_point_pv + (pos - dew_point_pp) / (dew_point_np - dew_point_pp) * (dew_point_nv - dew_point_pv) ELSE coalesce(dew_point_pv, dew_point_nv) END AS dew_point,
    CASE WHEN precip_intensity IS NOT NULL THEN precip_intensity WHEN precip_intensity_pp IS NOT NULL AND precip_intensity_np IS NOT NULL THEN precip_intensity_pv + (pos - precip_intensity_pp) / (precip_intensity_np - precip_intensity_pp) * (precip_intensity_nv - precip_intensity_pv) ELSE coalesce(precip_intensity_pv, precip_intensity_nv) END AS precip_intensity,
    CASE WHEN precip_probability IS NOT NULL THEN precip_probability WHEN precip_probability_pp IS NOT NULL AND precip_probability_np IS NOT NULL THEN precip_probability_pv + (pos - precip_probability_pp) / (precip_probability_np - precip_probability_pp) * (precip_probability_nv - precip_probability_pv) ELSE coalesce(precip_probability_pv, precip_probability_nv) END AS precip_probability,
    CASE WHEN pressure_sea_level IS NOT NULL THEN pressure_sea_level WHEN pressure_sea_level_pp IS NOT NULL AND pressure_sea_level_np IS NOT NULL THEN pressure_sea_level_pv + (pos - pressure_sea_level_pp) / (pressure_sea_level_np - pressure_sea_level_pp) * (pressure_sea_level_nv - pressure_sea_level_pv) ELSE coalesce(pressure_sea_level_pv, pressure_sea_level_nv) END AS pressure_sea_level,
    CASE WHEN pressure_surface IS NOT NULL THEN pressure_surface WHEN pressure_surface_pp IS NOT NULL AND pressure_surface_np IS NOT NULL THEN pressure_surface_pv + (pos - pressure_surface_pp) / (pressure_surface_np - pressure_surface_pp) * (pressure_surface_nv - pressure_surface_pv) ELSE coalesce(pressure_surface_pv, pressure_surface_nv) END AS pressure_surface,
    CASE WHEN temperature IS NOT NULL THEN temperature WHEN temperature_pp IS NOT NULL AND temperature_np IS NOT NULL THEN temperature_pv + (pos - temperature_pp) / (temperature_np - temperature_pp) * (temperature_nv - temperature_pv) ELSE coalesce(temperature_pv, temperature_nv) END AS temperature,
    CASE WHEN temperature_apparent IS NOT NULL THEN temperature_apparent WHEN temperature_apparent_pp IS NOT NULL AND temperature_apparent_np IS NOT NULL THEN temperature_apparent_pv + (pos - temperature_apparent_pp) / (temperature_apparent_np - temperature_apparent_pp) * (temperature_apparent_nv - temperature_apparent_pv) ELSE coalesce(temperature_apparent_pv, temperature_apparent_nv) END AS temperature_apparent,
    CASE WHEN uv_index IS NOT NULL THEN uv_index WHEN uv_index_pp IS NOT NULL AND uv_index_np IS NOT NULL THEN uv_index_pv + (pos - uv_index_pp) / (uv_index_np - uv_index_pp) * (uv_index_nv - uv_index_pv) ELSE coalesce(uv_index_pv, uv_index_nv) END AS uv_index,
    CASE WHEN wind_direction IS NOT NULL THEN wind_direction WHEN wind_direction_pp IS NOT NULL AND wind_direction_np IS NOT NULL THEN wind_direction_pv + (pos - wind_direction_pp) / (wind_direction_np - wind_direction_pp) * (wind_direction_nv - wind_direction_pv) ELSE coalesce(wind_direction_pv, wind_direction_nv) END AS wind_direction,
    CASE WHEN wind_speed IS NOT NULL THEN wind_speed WHEN wind_speed_pp IS NOT NULL AND wind_speed_np IS NOT NULL THEN wind_speed_pv + (pos - wind_speed_pp) / (wind_speed_np - wind_speed_pp) * (wind_speed_nv - wind_speed_pv) ELSE coalesce(wind_speed_pv, wind_speed_nv) END AS wind_speed,
    CASE WHEN tide_height IS NOT NULL THEN tide_height WHEN tide_height_pp IS NOT NULL AND tide_height_np IS NOT NULL THEN tide_height_pv + (pos - tide_height_pp) / (tide_height_np - tide_height_pp) * (tide_height_nv - tide_height_pv) ELSE coalesce(tide_height_pv, tide_height_nv) END AS tide_height
  FROM n1
),
stats AS (
  SELECT station_id, avg(water_temp) AS water_temp_mean, stddev_samp(water_temp) AS water_temp_std, avg(ph) AS ph_mean, stddev_samp(ph) AS ph_std, avg(dissolved_oxygen) AS dissolved_oxygen_mean, stddev_samp(dissolved_oxygen) AS dissolved_oxygen_std, avg(chlorophyll) AS chlorophyll_mean, stddev_samp(chlorophyll) AS chlorophyll_std, avg(phycocyanin) AS phycocyanin_mean, stddev_samp(phycocyanin) AS phycocyanin_std, avg(turbidity) AS turbidity_mean, stddev_samp(turbidity) AS turbidity_std, avg(nitrate) AS nitrate_mean, stddev_samp(nitrate) AS nitrate_std, avg(barometric_pressure) AS barometric_pressure_mean, stddev_samp(barometric_pressure) AS barometric_pressure_std, avg(wind_dir_avg) AS wind_dir_avg_mean, stddev_samp(wind_dir_avg) AS wind_dir_avg_std, avg(wind_speed_avg) AS wind_speed_avg_mean, stddev_samp(wind_speed_avg) AS wind_speed_avg_std, avg(wind_speed_max) AS wind_speed_max_mean, stddev_samp(wind_speed_max) AS wind_speed_max_std, avg(air_temp) AS air_temp_mean, stddev_samp(air_temp) AS air_temp_std, avg(rain_accumulation) AS rain_accumulation_mean, stddev_samp(rain_accumulation) AS rain_accumulation_std, avg(rain_intensity) AS rain_intensity_mean, stddev_samp(rain_intensity) AS rain_intensity_std, avg(rain_peak_intensity) AS rain_peak_intensity_mean, stddev_samp(rain_peak_intensity) AS rain_peak_intensity_std, avg(water_level) AS water_level_mean, stddev_samp(water_level) AS water_level_std, avg(solar_radiation) AS solar_radiation_mean, stddev_samp(solar_radiation) AS solar_radiation_std, avg(humidity) AS humidity_mean, stddev_samp(humidity) AS humidity_std, avg(cloud_cover) AS cloud_cover_mean, stddev_samp(cloud_cover) AS cloud_cover_std, avg(dew_point) AS dew_point_mean, stddev_samp(dew_point) AS dew_point_std, avg(precip_intensity) AS precip_intensity_mean, stddev_samp(precip_intensity) AS precip_intensity_std, avg(precip_probability) AS precip_probability_mean, stddev_samp(precip_probability) AS precip_probability_std, avg(pressure_sea_level) AS pressure_sea_level_mean, stddev_samp(pressure_sea_level) AS pressure_sea_level_std, avg(pressure_surface) AS pressure_surface_mean, stddev_samp(pressure_surface) AS pressure_surface_std, avg(temperature) AS temperature_mean, stddev_samp(temperature) AS temperature_std, avg(temperature_apparent) AS temperature_apparent_mean, stddev_samp(temperature_apparent) AS temperature_apparent_std, avg(uv_index) AS uv_index_mean, stddev_samp(uv_index) AS uv_index_std, avg(wind_direction) AS wind_direction_mean, stddev_samp(wind_direction) AS wind_direction_std, avg(wind_speed) AS wind_speed_mean, stddev_samp(wind_speed) AS wind_speed_std, avg(tide_height) AS tide_height_mean, stddev_samp(tide_height) AS tide_height_std
  FROM i1 GROUP BY station_id
),
f AS (
  SELECT i1.station_id, i1.hour, i1.pos,
    CASE WHEN s.water_temp_std > 0 AND abs(i1.water_temp - s.water_temp_mean) / s.water_temp_std > 4 THEN NULL ELSE i1.water_temp END AS water_temp,
    CASE WHEN s.ph_std > 0 AND abs(i1.ph - s.ph_mean) / s.ph_std > 4 THEN NULL ELSE i1.ph END AS ph,
    CASE WHEN s.dissolved_oxygen_std > 0 AND abs(i1.dissolved_oxygen - s.dissolved_oxygen_mean) / s.dissolved_oxygen_std > 4 THEN NULL ELSE i1.dissolved_oxygen END AS dissolved_oxygen,
    CASE WHEN s.chlorophyll_std > 0 AND abs(i1.chlorophyll - s.chlorophyll_mean) / s.chlorophyll_std > 4 THEN NULL ELSE i1.chlorophyll END AS chlorophyll,
    CASE WHEN s.phycocyanin_std > 0 AND abs(i1.phycocyanin - s.phycocyanin_mean) / s.phycocyanin_std > 4 THEN NULL ELSE i1.phycocyanin END AS phycocyanin,
    CASE WHEN s.turbidity_std > 0 AND abs(i1.turbidity - s.turbidity_mean) / s.turbidity_std > 4 THEN NULL ELSE i1.turbidity END AS turbidity,
    CASE WHEN s.nitrate_std > 0 AND abs(i1.nitrate - s.nitrate_mean) / s.nitrate_std > 4 THEN NULL ELSE i1.nitrate END AS nitrate,
    CASE WHEN s.barometric_pressure_std > 0 AND abs(i1.barometric_pressure - s.barometric_pressure_mean) / s.barometric_pressure_std > 4 THEN NULL ELSE i1.barometric_pressure END AS barometric_pressure,
    CASE WHEN s.wind_dir_avg_std > 0 AND abs(i1.wind_dir_avg - s.wind_dir_avg_mean) / s.wind_dir_avg_std > 4 THEN NULL ELSE i1.wind_dir_avg END AS wind_dir_avg,
    CASE WHEN s.wind_speed_avg_std > 0 AND abs(i1.wind_speed_avg - s.wind_speed_avg_mean) / s.wind_speed_avg_std > 4 THEN NULL ELSE i1.wind_speed_avg END AS wind_speed_avg,
    CASE WHEN s.wind_speed_max_std > 0 AND abs(i1.wind_speed_max - s.wind_speed_max_mean) / s.wind_speed_max_std > 4 THEN NULL ELSE i1.wind_speed_max END AS wind_speed_max,
    CASE WHEN s.air_temp_std > 0 AND abs(i1.air_temp - s.air_temp_mean) / s.air_temp_std > 4 THEN NULL ELSE i1.air_temp END AS air_temp,
    CASE WHEN s.rain_accumulation_std > 0 AND abs(i1.rain_accumulation - s.rain_accumulation_mean) / s.rain_accumulation_std > 4 THEN NULL ELSE i1.rain_accumulation END AS rain_accumulation,
    CASE WHEN s.rain_intensity_std > 0 AND abs(i1.rain_intensity - s.rain_intensity_mean) / s.rain_intensity_std > 4 THEN NULL ELSE i1.rain_intensity END AS rain_intensity,
    CASE WHEN s.rain_peak_intensity_std > 0 AND abs(i1.rain_peak_intensity - s.rain_peak_intensity_mean) / s.rain_peak_intensity_std > 4 THEN NULL ELSE i1.rain_peak_intensity END AS rain_peak_intensity,
    CASE WHEN s.water_level_std > 0 AND abs(i1.water_level - s.water_level_mean) / s.water_level_std > 4 THEN NULL ELSE i1.water_level END AS water_level,
    CASE WHEN s.solar_radiation_std > 0 AND abs(i1.solar_radiation - s.solar_radiation_mean) / s.solar_radiation_std > 4 THEN NULL ELSE i1.solar_radiation END AS solar_radiation,
    CASE WHEN s.humidity_std > 0 AND abs(i1.humidity - s.humidity_mean) / s.humidity_std > 4 THEN NULL ELSE i1.humidity END AS humidity,
    CASE WHEN s.cloud_cover_std > 0 AND abs(i1.cloud_cover - s.cloud_cover_mean) / s.cloud_cover_std > 4 THEN NULL ELSE i1.cloud_cover END AS cloud_cover,
    CASE WHEN s.dew_point_std > 0 AND abs(i1.dew_point - s.dew_point_mean) / s.dew_point_std > 4 THEN NULL ELSE i1.dew_point END AS dew_point,
    CASE WHEN s.precip_intensity_std > 0 AND abs(i1.precip_intensity - s.precip_intensity_mean) / s.precip_intensity_std > 4 THEN NULL ELSE i1.precip_intensity END AS precip_intensity,
    CASE WHEN s.precip_probability_std > 0 AND abs(i1.precip_probability - s.precip_probability_mean) / s.precip_probability_std > 4 THEN NULL ELSE i1.precip_probability END AS precip_probability,
    CASE WHEN s.pressure_sea_level_std > 0 AND abs(i1.pressure_sea_level - s.pressure_sea_level_mean) / s.pressure_sea_level_std > 4 THEN NULL ELSE i1.pressure_sea_level END AS pressure_sea_level,
    CASE WHEN s.pressure_surface_std > 0 AND abs(i1.pressure_surface - s.pressure_surface_mean) / s.pressure_surface_std > 4 THEN NULL ELSE i1.pressure_surface END AS pressure_surface,
    CASE WHEN s.temperature_std > 0 AND abs(i1.temperature - s.temperature_mean) / s.temperature_std > 4 THEN NULL ELSE i1.temperature END AS temperature,
    CASE WHEN s.temperature_apparent_std > 0 AND abs(i1.temperature_apparent - s.temperature_apparent_mean) / s.temperature_apparent_std > 4 THEN NULL ELSE i1.temperature_apparent END AS temperature_apparent,
    CASE WHEN s.uv_index_std > 0 AND abs(i1.uv_index - s.uv_index_mean) / s.uv_index_std > 4 THEN NULL ELSE i1.uv_index END AS uv_index,
    CASE WHEN s.wind_direction_std > 0 AND abs(i1.wind_direction - s.wind_direction_mean) / s.wind_direction_std > 4 THEN NULL ELSE i1.wind_direction END AS wind_direction,
    CASE WHEN s.wind_speed_std > 0 AND abs(i1.wind_speed - s.wind_speed_mean) / s.wind_speed_std > 4 THEN NULL ELSE i1.wind_speed END AS wind_speed,
    CASE WHEN s.tide_height_std > 0 AND abs(i1.tide_height - s.tide_height_mean) / s.tide_height_std > 4 THEN NULL ELSE i1.tide_height END AS tide_height
  FROM i1 JOIN stats s ON s.station_id = i1.station_id
),
n2 AS (
  SELECT station_id, hour, pos, water_temp, ph, dissolved_oxygen, chlorophyll, phycocyanin, turbidity, nitrate, barometric_pressure, wind_dir_avg, wind_speed_avg, wind_speed_max, air_temp, rain_accumulation, rain_intensity, rain_peak_intensity, water_level, solar_radiation, humidity, cloud_cover, dew_point, precip_intensity, precip_probability, pressure_sea_level, pressure_surface, temperature, temperature_apparent, uv_index, wind_direction, wind_speed, tide_height,
    max(CASE WHEN water_temp IS NOT NULL THEN pos END) OVER before AS water_temp_pp, last_value(water_temp IGNORE NULLS) OVER before AS water_temp_pv, min(CASE WHEN water_temp IS NOT NULL THEN pos END) OVER after AS water_temp_np, first_value(water_temp IGNORE NULLS) OVER after AS water_temp_nv,
    max(CASE WHEN ph IS NOT NULL THEN pos END) OVER before AS ph_pp, last_value(ph IGNORE NULLS) OVER before AS ph_pv, min(CASE WHEN ph IS NOT NULL THEN pos END) OVER after AS ph_np, first_value(ph IGNORE NULLS) OVER after AS ph_nv,
    max(CASE WHEN dissolved_oxygen IS NOT NULL THEN pos END) OVER before AS dissolved_oxygen_pp, last_value(dissolved_oxygen IGNORE NULLS) OVER before AS dissolved_oxygen_pv, min(CASE WHEN dissolved_oxygen IS NOT NULL THEN pos END) OVER after AS dissolved_oxygen_np, first_value(dissolved_oxygen IGNORE NULLS) OVER after AS dissolved_oxygen_nv,
    max(CASE WHEN chlorophyll IS NOT NULL THEN pos END) OVER before AS chlorophyll_pp, last_value(chlorophyll IGNORE NULLS) OVER before AS chlorophyll_pv, min(CASE WHEN chlorophyll IS NOT NULL THEN pos END) OVER after AS chlorophyll_np, first_value(chlorophyll IGNORE NULLS) OVER after AS chlorophyll_nv,
    max(CASE WHEN phycocyanin IS NOT NULL THEN pos END) OVER before AS phycocyanin_pp, last_value(phycocyanin IGNORE NULLS) OVER before AS phycocyanin_pv, min(CASE WHEN phycocyanin IS NOT NULL THEN pos END) OVER after AS phycocyanin_np, first_value(phycocyanin IGNORE NULLS) OVER after AS phycocyanin_nv,
    max(CASE WHEN turbidity IS NOT NULL THEN pos END) OVER before AS turbidity_pp, last_value(turbidity IGNORE NULLS) OVER before AS turbidity_pv, min(CASE WHEN turbidity IS NOT NULL THEN pos END) OVER after AS turbidity_np, first_value(turbidity IGNORE NULLS) OVER after AS turbidity_nv,
    max(CASE WHEN nitrate IS NOT NULL THEN pos END) OVER before AS nitrate_pp, last_value(nitrate IGNORE NULLS) OVER before AS nitrate_pv, min(CASE WHEN nitrate IS NOT NULL THEN pos END) OVER after AS nitrate_np, first_value(nitrate IGNORE NULLS) OVER after AS nitrate_nv,
    max(CASE WHEN barometric_pressure IS NOT NULL THEN pos END) OVER before AS barometric_pressure_pp, last_value(barometric_pressure IGNORE NULLS) OVER before AS barometric_pressure_pv, min(CASE WHEN barometric_pressure IS NOT NULL THEN pos END) OVER after AS barometric_pressure_np, first_value(barometric_pressure IGNORE NULLS) OVER after AS barometric_pressure_nv,
    max(CASE WHEN wind_dir_avg IS NOT NULL THEN pos END) OVER before AS wind_dir_avg_pp, last_value(wind_dir_avg IGNORE NULLS) OVER before AS wind_dir_avg_pv, min(CASE WHEN wind_dir_avg IS NOT NULL THEN pos END) OVER after AS wind_dir_avg_np, first_value(wind_dir_avg IGNORE NULLS) OVER after AS wind_dir_avg_nv,
    max(CASE WHEN wind_speed_avg IS NOT NULL THEN pos END) OVER before AS wind_speed_avg_pp, last_value(wind_speed_avg IGNORE NULLS) OVER before AS wind_speed_avg_pv, min(CASE WHEN wind_speed_avg IS NOT NULL THEN pos END) OVER after AS wind_speed_avg_np, first_value(wind_speed_avg IGNORE NULLS) OVER after AS wind_speed_avg_nv,
    max(CASE WHEN wind_speed_max IS NOT NULL THEN pos END) OVER before AS wind_speed_max_pp, last_value(wind_speed_max IGNORE NULLS) OVER before AS wind_speed_max_pv, min(CASE WHEN wind_speed_max IS NOT NULL THEN pos END) OVER after AS wind_speed_max_np, first_value(wind_speed_max IGNORE NULLS) OVER after AS wind_speed_max_nv,
    max(CASE WHEN air_temp IS NOT NULL THEN pos END) OVER before AS air_temp_pp, last_value(air_temp IGNORE NULLS) OVER before AS air_temp_pv, min(CASE WHEN air_temp IS NOT NULL THEN pos END) OVER after AS air_temp_np, first_value(air_temp IGNORE NULLS) OVER after AS air_temp_nv,
    max(CASE WHEN rain_accumulation IS NOT NULL THEN pos END) OVER before AS rain_accumulation_pp, last_value(rain_accumulation IGNORE NULLS) OVER before AS rain_accumulation_pv, min(CASE WHEN rain_accumulation IS NOT NULL THEN pos END) OVER after AS rain_accumulation_np, first_value(rain_accumulation IGNORE NULLS) OVER after AS rain_accumulation_nv,
    max(CASE WHEN rain_intensity IS NOT NULL THEN pos END) OVER before AS rain_intensity_pp, last_value(rain_intensity IGNORE NULLS) OVER before AS rain_intensity_pv, min(CASE WHEN rain_intensity IS NOT NULL THEN pos END) OVER after AS rain_intensity_np, first_value(rain_intensity IGNORE NULLS) OVER after AS rain_intensity_nv,
    max(CASE WHEN rain_peak_intensity IS NOT NULL THEN pos END) OVER before AS rain_peak_intensity_pp, last_value(rain_peak_intensity IGNORE NULLS) OVER before AS rain_peak_intensity_pv, min(CASE WHEN rain_peak_intensity IS NOT NULL THEN pos END) OVER after AS rain_peak_intensity_np, first_value(rain_peak_intensity IGNORE NULLS) OVER after AS rain_peak_intensity_nv,
    max(CASE WHEN water_level IS NOT NULL THEN pos END) OVER before AS water_level_pp, last_value(water_level IGNORE NULLS) OVER before AS water_level_pv, min(CASE WHEN water_level IS NOT NULL THEN pos END) OVER after AS water_level_np, first_value(water_level IGNORE NULLS) OVER after AS water_level_nv,
    max(CASE WHEN solar_radiation IS NOT NULL THEN pos END) OVER before AS solar_radiation_pp, last_value(solar_radiation IGNORE NULLS) OVER before AS solar_radiation_pv, min(CASE WHEN solar_radiation IS NOT NULL THEN pos END) OVER after AS solar_radiation_np, first_value(solar_radiation IGNORE NULLS) OVER after AS solar_radiation_nv,
    max(CASE WHEN humidity IS NOT NULL THEN pos END) OVER before AS humidity_pp, last_value(humidity IGNORE NULLS) OVER before AS humidity_pv, min(CASE WHEN humidity IS NOT NULL THEN pos END) OVER after AS humidity_np, first_value(humidity IGNORE NULLS) OVER after AS humidity_nv,
    max(CASE WHEN cloud_cover IS NOT NULL THEN pos END) OVER before AS cloud_cover_pp, last_value(cloud_cover IGNORE NULLS) OVER before AS cloud_cover_pv, min(CASE WHEN cloud_cover IS NOT NULL THEN pos END) OVER after AS cloud_cover_np, first_value(cloud_cover IGNORE NULLS) OVER after AS cloud_cover_nv,
    max(CASE WHEN dew_point IS NOT NULL THEN pos END) OVER before AS dew_point_pp, last_value(dew_point IGNORE NULLS) OVER before AS dew_point_pv, min(CASE WHEN dew_point IS NOT NULL THEN pos END) OVER after AS dew_point_np, first_value(dew_point IGNORE NULLS) OVER after AS dew_point_nv,
    max(CASE WHEN precip_intensity IS NOT NULL THEN pos END) OVER before AS precip_intensity_pp, last_value(precip_intensity IGNORE NULLS) OVER before AS precip_intensity_pv, min(CASE WHEN precip_intensity IS NOT NULL THEN pos END) OVER after AS precip_intensity_np, first_value(precip_intensity IGNORE NULLS) OVER after AS precip_intensity_nv,
    max(CASE WHEN precip_probability IS NOT NULL THEN pos END) OVER before AS precip_probability_pp, last_value(precip_probability IGNORE NULLS) OVER before AS precip_probability_pv, min(CASE WHEN precip_probability IS NOT NULL THEN pos END) OVER after AS precip_probability_np, first_value(precip_probability IGNORE NULLS) OVER after AS precip_probability_nv,
    max(CASE WHEN pressure_sea_level IS NOT NULL THEN pos END) OVER before AS pressure_sea_level_pp, last_value(pressure_sea_level IGNORE NULLS) OVER before AS pressure_sea_level_pv, min(CASE WHEN pressure_sea_level IS NOT NULL THEN pos END) OVER after AS pressure_sea_level_np, first_value(pressure_sea_level IGNORE NULLS) OVER after AS pressure_sea_level_nv,
    max(CASE WHEN pressure_surface IS NOT NULL THEN pos END) OVER before AS pressure_surface_pp, last_value(pressure_surface IGNORE NULLS) OVER before AS pressure_surface_pv, min(CASE WHEN pressure_surface IS NOT NULL THEN pos END) OVER after AS pressure_surface_np, first_value(pressure_surface IGNORE NULLS) OVER after AS pressure_surface_nv,
    max(CASE WHEN temperature IS NOT NULL THEN pos END) OVER before AS temperature_pp, last_value(temperature IGNORE NULLS) OVER before AS temperature_pv, min(CASE WHEN temperature IS NOT NULL THEN pos END) OVER after AS temperature_np, first_value(temperature IGNORE NULLS) OVER after AS temperature_nv,
    max(CASE WHEN temperature_apparent IS NOT NULL THEN pos END) OVER before AS temperature_apparent_pp, last_value(temperature_apparent IGNORE NULLS) OVER before AS temperature_apparent_pv, min(CASE WHEN temperature_apparent IS NOT NULL THEN pos END) OVER after AS temperature_apparent_np, first_value(temperature_apparent IGNORE NULLS) OVER after AS temperature_apparent_nv,
    max(CASE WHEN uv_index IS NOT NULL THEN pos END) OVER before AS uv_index_pp, last_value(uv_index IGNORE NULLS) OVER before AS uv_index_pv, min(CASE WHEN uv_index IS NOT NULL THEN pos END) OVER after AS uv_index_np, first_value(uv_index IGNORE NULLS) OVER after AS uv_index_nv,
    max(CASE WHEN wind_direction IS NOT NULL THEN pos END) OVER before AS wind_direction_pp, last_value(wind_direction IGNORE NULLS) OVER before AS wind_direction_pv, min(CASE WHEN wind_direction IS NOT NULL THEN pos END) OVER after AS wind_direction_np, first_value(wind_direction IGNORE NULLS) OVER after AS wind_direction_nv,
    max(CASE WHEN wind_speed IS NOT NULL THEN pos END) OVER before AS wind_speed_pp, last_value(wind_speed IGNORE NULLS) OVER before AS wind_speed_pv, min(CASE WHEN wind_speed IS NOT NULL THEN pos END) OVER after AS wind_speed_np, first_value(wind_speed IGNORE NULLS) OVER after AS wind_speed_nv,
    max(CASE WHEN tide_height IS NOT NULL THEN pos END) OVER before AS tide_height_pp, last_value(tide_height IGNORE NULLS) OVER before AS tide_height_pv, min(CASE WHEN tide_height IS NOT NULL THEN pos END) OVER after AS tide_height_np, first_value(tide_height IGNORE NULLS) OVER after AS tide_height_nv
  FROM f
  WINDOW before AS (PARTITION BY station_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         after AS (PARTITION BY station_id ORDER BY hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
i2 AS (
  SELECT station_id, hour,
    CASE WHEN water_temp IS NOT NULL THEN water_temp WHEN water_temp_pp IS NOT NULL AND water_temp_np IS NOT NULL THEN water_temp_pv + (pos - water_temp_pp) / (water_temp_np - water_temp_pp) * (water_temp_nv - water_temp_pv) ELSE coalesce(water_temp_pv, water_temp_nv) END AS water_temp,
    CASE WHEN ph IS NOT NULL THEN ph WHEN ph_pp IS NOT NULL AND ph_np IS NOT NULL THEN ph_pv + (pos - ph_pp) / (ph_np - ph_pp) * (ph_nv - ph_pv) ELSE coalesce(ph_pv, ph_nv) END AS ph,
    CASE WHEN dissolved_oxygen IS NOT NULL THEN dissolved_oxygen WHEN dissolved_oxygen_pp IS NOT NULL AND dissolved_oxygen_np IS NOT NULL THEN dissolved_oxygen_pv + (pos - dissolved_oxygen_pp) / (dissolved_oxygen_np - dissolved_oxygen_pp) * (dissolved_oxygen_nv - dissolved_oxygen_pv) ELSE coalesce(dissolved_oxygen_pv, dissolved_oxygen_nv) END AS dissolved_oxygen,
    CASE WHEN chlorophyll IS NOT NULL THEN chlorophyll WHEN chlorophyll_pp IS NOT NULL AND chlorophyll_np IS NOT NULL THEN chlorophyll_pv + (pos - chlorophyll_pp) / (chlorophyll_np - chlorophyll_pp) * (chlorophyll_nv - chlorophyll_pv) ELSE coalesce(chlorophyll_pv, chlorophyll_nv) END AS chlorophyll,
    CASE WHEN phycocyanin IS NOT NULL THEN phycocyanin WHEN phycocyanin_pp IS NOT NULL AND phycocyanin_np IS NOT NULL THEN phycocyanin_pv + (pos - phycocyanin_pp) / (phycocyanin_np - phycocyanin_pp) * (phycocyanin_nv - phycocyanin_pv) ELSE coalesce(phycocyanin_pv, phycocyanin_nv) END AS phycocyanin,
    CASE WHEN turbidity IS NOT NULL THEN turbidity WHEN turbidity_pp IS NOT NULL AND turbidity_np IS NOT NULL THEN turbidity_pv + (pos - turbidity_pp) / (turbidity_np - turbidity_pp) * (turbidity_nv - turbidity_pv) ELSE coalesce(turbidity_pv, turbidity_nv) END AS turbidity,
    CASE WHEN nitrate IS NOT NULL THEN nitrate WHEN nitrate_pp IS NOT NULL AND nitrate_np IS NOT NULL THEN nitrate_pv + (pos - nitrate_pp) / (nitrate_np - nitrate_pp) * (nitrate_nv - nitrate_pv) ELSE coalesce(nitrate_pv, nitrate_nv) END AS nitrate,
    CASE WHEN barometric_pressure IS NOT NULL THEN barometric_pressure WHEN barometric_pressure_pp IS NOT NULL AND barometric_pressure_np IS NOT NULL THEN barometric_pressure_pv + (pos - barometric_pressure_pp) / (barometric_pressure_np - barometric_pressure_pp) * (barometric_pressure_nv - barometric_pressure_pv) ELSE coalesce(barometric_pressure_pv, barometric_pressure_nv) END AS barometric_pressure,
    CASE WHEN wind_dir_avg IS NOT NULL THEN wind_dir_avg WHEN wind_dir_avg_pp IS NOT NULL AND wind_dir_avg_np IS NOT NULL THEN wind_dir_avg_pv + (pos - wind_dir_avg_pp) / (wind_dir_avg_np - wind_dir_avg_pp) * (wind_dir_avg_nv - wind_dir_avg_pv) ELSE coalesce(wind_dir_avg_pv, wind_dir_avg_nv) END AS wind_dir_avg,
    CASE WHEN wind_speed_avg IS NOT NULL THEN wind_speed_avg WHEN wind_speed_avg_pp IS NOT NULL AND wind_speed_avg_np IS NOT NULL THEN wind_speed_avg_pv + (pos - wind_speed_avg_pp) / (wind_speed_avg_np - wind_speed_avg_pp) * (wind_speed_avg_nv - wind_speed_avg_pv) ELSE coalesce(wind_speed_avg_pv, wind_speed_avg_nv) END AS wind_speed_avg,
    CASE WHEN wind_speed_max IS NOT NULL THEN wind_speed_max WHEN wind_speed_max_pp IS NOT NULL AND wind_speed_max_np IS NOT NULL THEN wind_speed_max_pv + (pos - wind_speed_max_pp) / (wind_speed_max_np - wind_speed_max_pp) * (wind_speed_max_nv - wind_speed_max_pv) ELSE coalesce(wind_speed_max_pv, wind_speed_max_nv) END AS wind_speed_max,
    CASE WHEN air_temp IS NOT NULL THEN air_temp WHEN air_temp_pp IS NOT NULL AND air_temp_np IS NOT NULL THEN air_temp_pv + (pos - air_temp_pp) / (air_temp_np - air_temp_pp) * (air_temp_nv - air_temp_pv) ELSE coalesce(air_temp_pv, air_temp_nv) END AS air_temp,
    CASE WHEN rain_accumulation IS NOT NULL THEN rain_accumulation WHEN rain_accumulation_pp IS NOT NULL AND rain_accumulation_np IS NOT NULL THEN rain_accumulation_pv + (pos - rain_accumulation_pp) / (rain_accumulation_np - rain_accumulation_pp) * (rain_accumulation_nv - rain_accumulation_pv) ELSE coalesce(rain_accumulation_pv, rain_accumulation_nv) END AS rain_accumulation,
    CASE WHEN rain_intensity IS NOT NULL THEN rain_intensity WHEN rain_intensity_pp IS NOT NULL AND rain_intensity_np IS NOT NULL THEN rain_intensity_pv + (pos - rain_intensity_pp) / (rain_intensity_np - rain_intensity_pp) * (rain_intensity_nv - rain_intensity_pv) ELSE coalesce(rain_intensity_pv, rain_intensity_nv) END AS rain_intensity,
    CASE WHEN rain_peak_intensity IS NOT NULL THEN rain_peak_intensity WHEN rain_peak_intensity_pp IS NOT NULL AND rain_peak_intensity_np IS NOT NULL THEN rain_peak_intensity_pv + (pos - rain_peak_intensity_pp) / (rain_peak_intensity_np - rain_peak_intensity_pp) * (rain_peak_intensity_nv - rain_peak_intensity_pv) ELSE coalesce(rain_peak_intensity_pv, rain_peak_intensity_nv) END AS rain_peak_intensity,
    CASE WHEN water_level IS NOT NULL THEN water_level WHEN water_level_pp IS NOT NULL AND water_level_np IS NOT NULL THEN water_level_pv + (pos - water_level_pp) / (water_level_np - water_level_pp) * (water_level_nv - water_level_pv) ELSE coalesce(water_level_pv, water_level_nv) END AS water_level,
    CASE WHEN solar_radiation IS NOT NULL THEN solar_radiation WHEN solar_radiation_pp IS NOT NULL AND solar_radiation_np IS NOT NULL THEN solar_radiation_pv + (pos - solar_radiation_pp) / (solar_radiation_np - solar_radiation_pp) * (solar_radiation_nv - solar_radiation_pv) ELSE coalesce(solar_radiation_pv, solar_radiation_nv) END AS solar_radiation,
    CASE WHEN humidity IS NOT NULL THEN humidity WHEN humidity_pp IS NOT NULL AND humidity_np IS NOT NULL THEN humidity_pv + (pos - humidity_pp) / (humidity_np - humidity_pp) * (humidity_nv - humidity_pv) ELSE coalesce(humidity_pv, humidity_nv) END AS humidity,
    CASE WHEN cloud_cover IS NOT NULL THEN cloud_cover WHEN cloud_cover_pp IS NOT NULL AND cloud_cover_np IS NOT NULL THEN cloud_cover_pv + (pos - cloud_cover_pp) / (cloud_cover_np - cloud_cover_pp) * (cloud_cover_nv - cloud_cover_pv) ELSE coalesce(cloud_cover_pv, cloud_cover_nv) END AS cloud_cover,
    CASE WHEN dew_point IS NOT NULL THEN dew_point WHEN dew_point_pp IS NOT NULL AND dew_point_np IS NOT NULL THEN dew_point_pv + (pos - dew_point_pp) / (dew_point_np - dew_point_pp) * (dew_point_nv - dew_point_pv) ELSE coalesce(dew_point_pv, dew_point_nv) END AS dew_point,
    CASE WHEN precip_intensity IS NOT NULL THEN precip_intensity WHEN precip_intensity_pp IS NOT NULL AND precip_intensity_np IS NOT NULL THEN precip_intensity_pv + (pos - precip_intensity_pp) / (precip_intensity_np - precip_intensity_pp) * (precip_intensity_nv - precip_intensity_pv) ELSE coalesce(precip_intensity_pv, precip_intensity_nv) END AS precip_intensity,
    CASE WHEN precip_probability IS NOT NULL THEN precip_probability WHEN precip_probability_pp IS NOT NULL AND precip_probability_np IS NOT NULL THEN precip_probability_pv + (pos - precip_probability_pp) / (precip_probability_np - precip_probability_pp) * (precip_probability_nv - precip_probability_pv) ELSE coalesce(precip_probability_pv, precip_probability_nv) END AS precip_probability,
    CASE WHEN pressure_sea_level IS NOT NULL THEN pressure_sea_level WHEN pressure_sea_level_pp IS NOT NULL AND pressure_sea_level_np IS NOT NULL THEN pressure_sea_level_pv + (pos - pressure_sea_level_pp) / (pressure_sea_level_np - pressure_sea_level_pp) * (pressure_sea_level_nv - pressure_sea_level_pv) ELSE coalesce(pressure_sea_level_pv, pressure_sea_level_nv) END AS pressure_sea_level,
    CASE WHEN pressure_surface IS NOT NULL THEN pressure_surface WHEN pressure_surface_pp IS NOT NULL AND pressure_surface_np IS NOT NULL THEN pressure_surface_pv + (pos - pressure_surface_pp) / (pressure_surface_np - pressure_surface_pp) * (pressure_surface_nv - pressure_surface_pv) ELSE coalesce(pressure_surface_pv, pressure_surface_nv) END AS pressure_surface,
    CASE WHEN temperature IS NOT NULL THEN temperature WHEN temperature_pp IS NOT NULL AND temperature_np IS NOT NULL THEN temperature_pv + (pos - temperature_pp) / (temperature_np - temperature_pp) * (temperature_nv - temperature_pv) ELSE coalesce(temperature_pv, temperature_nv) END AS temperature,
    CASE WHEN temperature_apparent IS NOT NULL THEN temperature_apparent WHEN temperature_apparent_pp IS NOT NULL AND temperature_apparent_np IS NOT NULL THEN temperature_apparent_pv + (pos - temperature_apparent_pp) / (temperature_apparent_np - temperature_apparent_pp) * (temperature_apparent_nv - temperature_apparent_pv) ELSE coalesce(temperature_apparent_pv, temperature_apparent_nv) END AS temperature_apparent,
    CASE WHEN uv_index IS NOT NULL THEN uv_index WHEN uv_index_pp IS NOT NULL AND uv_index_np IS NOT NULL THEN uv_index_pv + (pos - uv_index_pp) / (uv_index_np - uv_index_pp) * (uv_index_nv - uv_index_pv) ELSE coalesce(uv_index_pv, uv_index_nv) END AS uv_index,
    CASE WHEN wind_direction IS NOT NULL THEN wind_direction WHEN wind_direction_pp IS NOT NULL AND wind_direction_np IS NOT NULL THEN wind_direction_pv + (pos - wind_direction_pp) / (wind_direction_np - wind_direction_pp) * (wind_direction_nv - wind_direction_pv) ELSE coalesce(wind_direction_pv, wind_direction_nv) END AS wind_direction,
    CASE WHEN wind_speed IS NOT NULL THEN wind_speed WHEN wind_speed_pp IS NOT NULL AND wind_speed_np IS NOT NULL THEN wind_speed_pv + (pos - wind_speed_pp) / (wind_speed_np - wind_speed_pp) * (wind_speed_nv - wind_speed_pv) ELSE coalesce(wind_speed_pv, wind_speed_nv) END AS wind_speed,
    CASE WHEN tide_height IS NOT NULL THEN tide_height WHEN tide_height_pp IS NOT NULL AND tide_height_np IS NOT NULL THEN tide_height_pv + (pos - tide_height_pp) / (tide_height_np - tide_height_pp) * (tide_height_nv - tide_height_pv) ELSE coalesce(tide_height_pv, tide_height_nv) END AS tide_height
  FROM n2
)
SELECT station_id, hour,
  CASE WHEN water_temp IS NULL THEN NULL WHEN water_temp < 0 THEN 0 WHEN water_temp > 40 THEN 40 ELSE water_temp END AS water_temp,
  CASE WHEN ph IS NULL THEN NULL WHEN ph < 0 THEN 0 WHEN ph > 14 THEN 14 ELSE ph END AS ph,
  CASE WHEN dissolved_oxygen IS NULL THEN NULL WHEN dissolved_oxygen < 0 THEN 0 WHEN dissolved_oxygen > 20 THEN 20 ELSE dissolved_oxygen END AS dissolved_oxygen,
  CASE WHEN chlorophyll IS NULL THEN NULL WHEN chlorophyll < 0 THEN 0 WHEN chlorophyll > 150 THEN 150 ELSE chlorophyll END AS chlorophyll,
  CASE WHEN phycocyanin IS NULL THEN NULL WHEN phycocyanin < 0 THEN 0 WHEN phycocyanin > 100 THEN 100 ELSE phycocyanin END AS phycocyanin,
  CASE WHEN turbidity IS NULL THEN NULL WHEN turbidity < 0 THEN 0 WHEN turbidity > 300 THEN 300 ELSE turbidity END AS turbidity,
  CASE WHEN nitrate IS NULL THEN NULL WHEN nitrate < 0 THEN 0 WHEN nitrate > 50 THEN 50 ELSE nitrate END AS nitrate,
  CASE WHEN barometric_pressure IS NULL THEN NULL WHEN barometric_pressure < 950 THEN 950 WHEN barometric_pressure > 1050 THEN 1050 ELSE barometric_pressure END AS barometric_pressure,
  wind_dir_avg,
  CASE WHEN wind_speed_avg IS NULL THEN NULL WHEN wind_speed_avg < 0 THEN 0 WHEN wind_speed_avg > 50 THEN 50 ELSE wind_speed_avg END AS wind_speed_avg,
  wind_speed_max,
  CASE WHEN air_temp IS NULL THEN NULL WHEN air_temp < -10 THEN -10 WHEN air_temp > 45 THEN 45 ELSE air_temp END AS air_temp,
  CASE WHEN rain_accumulation IS NULL THEN NULL WHEN rain_accumulation < 0 THEN 0 WHEN rain_accumulation > 200 THEN 200 ELSE rain_accumulation END AS rain_accumulation,
  rain_intensity,
  rain_peak_intensity,
  water_level,
  CASE WHEN solar_radiation IS NULL THEN NULL WHEN solar_radiation < 0 THEN 0 WHEN solar_radiation > 1200 THEN 1200 ELSE solar_radiation END AS solar_radiation,
  CASE WHEN humidity IS NULL THEN NULL WHEN humidity < 0 THEN 0 WHEN humidity > 100 THEN 100 ELSE humidity END AS humidity,
  CASE WHEN cloud_cover IS NULL THEN NULL WHEN cloud_cover < 0 THEN 0 WHEN cloud_cover > 100 THEN 100 ELSE cloud_cover END AS cloud_cover,
  dew_point,
  precip_intensity,
  precip_probability,
  pressure_sea_level,
  pressure_surface,
  temperature,
  temperature_apparent,
  CASE WHEN uv_index IS NULL THEN NULL WHEN uv_index < 0 THEN 0 WHEN uv_index > 15 THEN 15 ELSE uv_index END AS uv_index,
  wind_direction,
  wind_speed,
  tide_height,
  CAST(hour(hour) AS INTEGER) AS hour_of_day, CAST(isodow(hour) - 1 AS INTEGER) AS day_of_week,
  CAST(month(hour) AS INTEGER) AS month, CAST(dayofyear(hour) AS INTEGER) AS day_of_year,
  CAST(isodow(hour) IN (6, 7) AS INTEGER) AS is_weekend, CAST(month(hour) BETWEEN 5 AND 10 AS INTEGER) AS is_wet_season
FROM i2
