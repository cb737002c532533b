-- Row-wise pier indicators combining temperature, salinity, oxygen, chlorophyll and pH.
SELECT station_id, hour,
  water_temp * salinity AS temp_salinity_interaction,
  CASE WHEN dissolved_oxygen_pct + 1 <> 0 THEN chlorophyll / (dissolved_oxygen_pct + 1) END AS chlor_do_ratio,
  chlorophyll * water_temp / 20 AS chlor_temp_interaction,
  abs(dissolved_oxygen_pct - 100) AS do_saturation_deviation,
  abs(ph - 8.1) AS ph_deviation,
  salinity - 33.5 AS salinity_anomaly
FROM ({pier_hours})
