"""DataFrame -> DataFrame operators, keyed by station and ordered by time."""
