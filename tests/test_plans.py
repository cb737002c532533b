"""Physical plans: no single-partition shuffle, no row-at-a-time Python, scans pruned to needed columns."""

import pytest

from brinescope.plans import analysis, buoys, study, weather

QUERIES = {
    "clean_readings_frame": lambda s, d: buoys.cleaned(s, d),
    "hourly_readings": buoys.hourly_readings,
    "label_pier_hours": buoys.label_pier_hours,
    "summary_stats": buoys.summary_stats,
    "readings_file_audit": buoys.readings_file_audit,
    "correlation_matrix": analysis.correlation_matrix,
    "lag_features": analysis.lag_features,
    "interpolate_gaps": analysis.interpolate_gaps,
    "array_wide": study.array_wide,
    "hourly_weather": weather.hourly_weather,
    "exp_smooth": weather.exp_smooth,
}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_is_distributed(spark, small_dir, name):
    plan = physical_plan(QUERIES[name](spark, small_dir))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan


def test_readings_scan_reads_only_the_pier_columns(spark, small_dir):
    plan = physical_plan(buoys.label_pier_hours(spark, small_dir))
    schemas = [line.split("ReadSchema:")[1] for line in plan.splitlines()
               if "readings.parquet" in line and "ReadSchema:" in line]
    assert schemas
    for schema in schemas:
        for unused in ("received_at", "pco2", "nitrate", "fluorescence", "dissolved_oxygen_umol", "nitrate_qc"):
            assert unused not in schema, (unused, schema)
