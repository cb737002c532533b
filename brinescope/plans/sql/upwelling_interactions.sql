-- Row-wise products and ratios of upwelling parameters (a zero divisor gives NULL).
SELECT station_id, hour,
  water_temp * dissolved_oxygen_pct AS temp_do_interaction,
  ph * water_temp AS ph_temp_interaction,
  salinity * water_temp AS salinity_temp_product,
  CASE WHEN fluorescence <> 0 THEN nitrate / fluorescence END AS nitrate_fluor_ratio,
  CASE WHEN dissolved_oxygen_pct <> 0 THEN fluorescence / dissolved_oxygen_pct END AS fluor_do_ratio,
  CASE WHEN fluorescence <> 0 THEN beam_attenuation / fluorescence END AS turbidity_algae_ratio
FROM ({upwelling_hours})
