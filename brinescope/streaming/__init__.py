"""Structured Streaming jobs: continuous reading ingest and hourly label maintenance."""

from brinescope.streaming.ingest import (
    LabelTable, ReadingsTable, start_pier_labels, start_readings_ingest,
)

__all__ = ["ReadingsTable", "LabelTable", "start_readings_ingest", "start_pier_labels"]
