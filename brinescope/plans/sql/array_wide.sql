-- One wide row per array sample point (station_id, file, idx): each known
-- variable becomes a column, its QC Aggregate Flag an integer <column>_qc; values
-- below -9000 and NaN are NULL (NaN is tested as neither finite nor infinite); exact repeats of a record count once.
WITH v AS (
  SELECT station_id, file, idx, epoch_s, long_name,
         CASE WHEN (NOT isfinite(value) AND NOT isinf(value)) OR value < -9000 THEN NULL ELSE value END AS v
  FROM array_values
)
SELECT station_id, file, idx, make_timestamp(CAST(round(min(epoch_s) * 1000000) AS BIGINT)) AS time,
  max(CASE WHEN long_name = 'Water Temperature (CTD)' THEN v END) AS water_temp,
  max(CASE WHEN long_name = 'Salinity (CTD)' THEN v END) AS salinity,
  max(CASE WHEN long_name = 'Chlorophyll (CTD)' THEN v END) AS chlorophyll,
  max(CASE WHEN long_name = 'Conductivity (CTD)' THEN v END) AS conductivity,
  max(CASE WHEN long_name = 'Sea Water Pressure (CTD)' THEN v END) AS pressure,
  max(CASE WHEN long_name = 'Sea Water Sigma-t (CTD)' THEN v END) AS density,
  max(CASE WHEN long_name = 'pH (SeapHOx external)' THEN v END) AS ph,
  max(CASE WHEN long_name = 'pH (SeapHOx internal)' THEN v END) AS ph_internal,
  max(CASE WHEN long_name = 'Oxygen Saturation (SeapHOx)' THEN v END) AS dissolved_oxygen_pct,
  max(CASE WHEN long_name = 'Dissolved Oxygen Concentration (SeapHOx)' THEN v END) AS dissolved_oxygen_mgl,
  max(CASE WHEN long_name = 'Water Temperature (SeapHOx)' THEN v END) AS water_temp_seaphox,
  max(CASE WHEN long_name = 'Salinity (SeapHOx)' THEN v END) AS salinity_seaphox,
  max(CASE WHEN long_name = 'Turbidity (ECO)' THEN v END) AS turbidity,
  max(CASE WHEN long_name = 'Chlorophyll (ECO)' THEN v END) AS chlorophyll_eco,
  max(CASE WHEN long_name = 'Fluorescent Dissolved Organic Matter (fDOM) (ECO)' THEN v END) AS fdom,
  CAST(max(CASE WHEN long_name = 'Water Temperature (CTD) QC Aggregate Flag' THEN v END) AS INTEGER) AS water_temp_qc,
  CAST(max(CASE WHEN long_name = 'Salinity (CTD) QC Aggregate Flag' THEN v END) AS INTEGER) AS salinity_qc,
  CAST(max(CASE WHEN long_name = 'Chlorophyll (CTD) QC Aggregate Flag' THEN v END) AS INTEGER) AS chlorophyll_qc,
  CAST(max(CASE WHEN long_name = 'Conductivity (CTD) QC Aggregate Flag' THEN v END) AS INTEGER) AS conductivity_qc,
  CAST(max(CASE WHEN long_name = 'Sea Water Pressure (CTD) QC Aggregate Flag' THEN v END) AS INTEGER) AS pressure_qc,
  CAST(max(CASE WHEN long_name = 'Sea Water Sigma-t (CTD) QC Aggregate Flag' THEN v END) AS INTEGER) AS density_qc,
  CAST(max(CASE WHEN long_name = 'pH (SeapHOx external) QC Aggregate Flag' THEN v END) AS INTEGER) AS ph_qc,
  CAST(max(CASE WHEN long_name = 'pH (SeapHOx internal) QC Aggregate Flag' THEN v END) AS INTEGER) AS ph_internal_qc,
  CAST(max(CASE WHEN long_name = 'Oxygen Saturation (SeapHOx) QC Aggregate Flag' THEN v END) AS INTEGER) AS dissolved_oxygen_pct_qc,
  CAST(max(CASE WHEN long_name = 'Dissolved Oxygen Concentration (SeapHOx) QC Aggregate Flag' THEN v END) AS INTEGER) AS dissolved_oxygen_mgl_qc,
  CAST(max(CASE WHEN long_name = 'Water Temperature (SeapHOx) QC Aggregate Flag' THEN v END) AS INTEGER) AS water_temp_seaphox_qc,
  CAST(max(CASE WHEN long_name = 'Salinity (SeapHOx) QC Aggregate Flag' THEN v END) AS INTEGER) AS salinity_seaphox_qc,
  CAST(max(CASE WHEN long_name = 'Turbidity (ECO) QC Aggregate Flag' THEN v END) AS INTEGER) AS turbidity_qc,
  CAST(max(CASE WHEN long_name = 'Chlorophyll (ECO) QC Aggregate Flag' THEN v END) AS INTEGER) AS chlorophyll_eco_qc,
  CAST(max(CASE WHEN long_name = 'Fluorescent Dissolved Organic Matter (fDOM) (ECO) QC Aggregate Flag' THEN v END) AS INTEGER) AS fdom_qc
FROM v GROUP BY station_id, file, idx
