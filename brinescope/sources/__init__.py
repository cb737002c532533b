"""Readers for the monitoring tables, decoders of raw feeds, and sinks."""

from brinescope.sources.tables import read_table, stations_of

__all__ = ["read_table", "stations_of"]
