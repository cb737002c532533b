"""brinescope: coastal water-quality analytics on Spark.

Raw sensor feeds (pier and upwelling buoys, sensor arrays, reef sondes, weather
stations, tide gauges) are cleaned, aligned on an hourly grid per station,
labelled SAFE / CAUTION / DANGER with per-profile threshold rules, turned into
lag, rolling, anomaly and tidal features, and analysed with correlations,
classifiers and clustering.  Every operator is a DataFrame transformation keyed
by station, so any number of stations runs in one plan.
"""

__version__ = "0.1.0"
