"""Tide-service responses: parsing, failures, de-duplication and the gauge catalogue check."""

from datetime import datetime

import pytest
from brinescope.sources.tides import parse_responses

SCHEMA = ("response_id bigint, tide_station string, product string, begin_date string, end_date string, "
          "fetched_at timestamp, body string")

# Response bodies below are made up for the test.
GOOD_DATA = '{"metadata": {"id": "TGAAAAA"}, "data": [{"t": "2024-01-01 00:00", "v": "1.250", "s": "0", "f": "0", "q": "v"}, {"t": "2024-01-01 00:06", "v": ""}]}'
GOOD_PRED = '{"predictions": [{"t": "2024-01-01 00:00", "v": "0.5"}, {"t": "2024-01-01 00:06", "v": "abc"}]}'
REFETCH = '{"data": [{"t": "2024-01-01 00:00", "v": "1.300"}]}'
TRUNCATED = '{"data": [{"t": "2024-01-01 00:00", "v": "1.0'
ERROR = '{"error": {"message": "No data was found."}}'
NEITHER = '{"metadata": {"id": "TGAAAAA"}}'


def responses(spark, extra=()):
    rows = [
        (1, "TGAAAAA", "water_level", "20240101", "20240102", datetime(2025, 1, 1), GOOD_DATA),
        (2, "TGAAAAA", "predictions", "20240101", "20240102", datetime(2025, 1, 1), GOOD_PRED),
        (3, "TGAAAAA", "water_level", "20240101", "20240102", datetime(2025, 2, 1), REFETCH),
        (4, "TGAAAAA", "water_level", "20240101", "20240102", datetime(2025, 1, 1), TRUNCATED),
        (5, "TGBBBBB", "water_level", "20240101", "20240102", datetime(2025, 1, 1), ERROR),
        (6, "TGBBBBB", "hourly_height", "20240101", "20240102", datetime(2025, 1, 1), NEITHER),
        *extra,
    ]
    return spark.createDataFrame(rows, SCHEMA)


def gauges(spark):
    return spark.createDataFrame([("TGAAAAA", "Harbour Mouth", 33.0, -117.0, "MLLW"),
                                  ("TGBBBBB", "Salt Marsh", 34.0, -118.0, "MLLW")],
                                 "tide_station string, name string, latitude double, longitude double, datum string")


def test_parse_splits_good_and_failed(spark):
    records, failed = parse_responses(responses(spark))
    reasons = {r["response_id"]: r["reason"] for r in failed.collect()}
    assert set(reasons) == {4, 5, 6}
    assert reasons[4] == "malformed JSON"
    assert reasons[5].startswith("service error")
    got = sorted((r["response_id"], r["time"], r["tide_height"]) for r in records.collect())
    assert got == [(1, datetime(2024, 1, 1, 0, 0), 1.25), (1, datetime(2024, 1, 1, 0, 6), None),
                   (2, datetime(2024, 1, 1, 0, 0), 0.5), (2, datetime(2024, 1, 1, 0, 6), None),
                   (3, datetime(2024, 1, 1, 0, 0), 1.3)]


def test_responses_are_dealt_out_before_they_are_parsed(spark):
    """Few tasks read the stored responses, as their files are small; many must share the parsing."""
    records, _ = parse_responses(responses(spark).coalesce(1))
    plan = records._jdf.queryExecution().executedPlan().toString()
    before = plan[plan.rindex("Exchange"):]
    assert "json" in plan and "json" not in before
