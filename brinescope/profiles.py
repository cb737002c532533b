"""Station profiles: which columns a feed fills, their valid ranges and hazard rules.

A profile is configuration, not code: the same operators run for every profile,
and each one reads its column lists, ranges, quality-flag map and rule list from
here.  Numbers below are the documented thresholds of the monitoring programme
and must not be changed casually: they decide the SAFE / CAUTION / DANGER labels.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SAFE, CAUTION, DANGER = 0, 1, 2
LABEL_NAMES = {SAFE: "SAFE", CAUTION: "CAUTION", DANGER: "DANGER"}

# The 16 measurement columns of the raw buoy / pier reading files.
READING_COLUMNS = (
    "water_temp", "ph", "dissolved_oxygen_pct", "dissolved_oxygen_mgl", "dissolved_oxygen_umol",
    "chlorophyll", "salinity", "conductivity", "pressure", "density", "nitrate", "fluorescence",
    "transmissivity", "beam_attenuation", "tide_height", "pco2",
)

# Quality-flag columns of the reading files, and the measurement each flag guards.
READING_QC = {
    "water_temp_qc": "water_temp",
    "ph_qc": "ph",
    "do_pct_qc": "dissolved_oxygen_pct",
    "do_mgl_qc": "dissolved_oxygen_mgl",
    "chlorophyll_qc": "chlorophyll",
    "salinity_qc": "salinity",
    "nitrate_qc": "nitrate",
}
# Flag codes that mark a value as unusable: 4 bad, 9 missing.
BAD_QC_CODES = (4, 9)

# Columns a pier station fills, and those of an upwelling mooring.
PIER_COLUMNS = (
    "water_temp", "ph", "dissolved_oxygen_pct", "dissolved_oxygen_mgl", "chlorophyll",
    "salinity", "conductivity", "pressure", "density",
)
UPWELLING_COLUMNS = (
    "water_temp", "ph", "dissolved_oxygen_pct", "dissolved_oxygen_umol", "nitrate", "salinity",
    "conductivity", "fluorescence", "transmissivity", "beam_attenuation", "tide_height", "pco2",
)

# Inclusive valid ranges; None is an open end.  A value outside becomes NULL.
PIER_RANGES = {
    "water_temp": (5, 35), "ph": (6.5, 9.5), "dissolved_oxygen_pct": (0, 200),
    "dissolved_oxygen_mgl": (0, 20), "chlorophyll": (-1, 200), "salinity": (0, 45),
    "conductivity": (0, 60),
}
UPWELLING_RANGES = {
    "water_temp": (-2, 30), "ph": (6.5, 10), "dissolved_oxygen_pct": (0, 200),
    "dissolved_oxygen_umol": (0, 600), "nitrate": (-5, 100), "salinity": (20, 40),
    "fluorescence": (-2, 200), "tide_height": (-2, 4), "beam_attenuation": (0, None),
}
ARRAY_RANGES = {
    "water_temp": (5, 35), "ph": (6.5, 9.5), "dissolved_oxygen_pct": (0, 200),
    "dissolved_oxygen_mgl": (0, 20), "chlorophyll": (-1, 200), "chlorophyll_eco": (-1, 200),
    "turbidity": (-1, 200), "fdom": (-5, 500), "salinity": (0, 45), "conductivity": (0, 60),
}
REEF_WATER_RANGES = {
    "turbidity": (None, 1000), "nitrate": (None, 100), "dissolved_oxygen_pct": (0, 200),
    "ph": (0, 14), "water_temp": (10, 40),
}
WEATHER_RANGES = {
    "barometric_pressure": (950, 1050), "wind_speed_avg": (0, 50), "wind_speed_max": (0, 50),
    "air_temp": (-10, 45), "humidity": (0, 100), "solar_radiation": (0, 1500),
}
# Physical bounds the generic cleaning step clamps to (values are kept, not nulled).
GENERIC_CLIP_BOUNDS = {
    "water_temp": (0, 40), "air_temp": (-10, 45), "ph": (0, 14), "dissolved_oxygen": (0, 20),
    "chlorophyll": (0, 150), "phycocyanin": (0, 100), "turbidity": (0, 300), "nitrate": (0, 50),
    "humidity": (0, 100), "cloud_cover": (0, 100), "barometric_pressure": (950, 1050),
    "wind_speed_avg": (0, 50), "rain_accumulation": (0, 200), "solar_radiation": (0, 1200),
    "uv_index": (0, 15),
}

# Sensor-array variable names and the column each becomes.
ARRAY_VARIABLES = {
    "Water Temperature (CTD)": "water_temp",
    "Salinity (CTD)": "salinity",
    "Chlorophyll (CTD)": "chlorophyll",
    "Conductivity (CTD)": "conductivity",
    "Sea Water Pressure (CTD)": "pressure",
    "Sea Water Sigma-t (CTD)": "density",
    "pH (SeapHOx external)": "ph",
    "pH (SeapHOx internal)": "ph_internal",
    "Oxygen Saturation (SeapHOx)": "dissolved_oxygen_pct",
    "Dissolved Oxygen Concentration (SeapHOx)": "dissolved_oxygen_mgl",
    "Water Temperature (SeapHOx)": "water_temp_seaphox",
    "Salinity (SeapHOx)": "salinity_seaphox",
    "Turbidity (ECO)": "turbidity",
    "Chlorophyll (ECO)": "chlorophyll_eco",
    "Fluorescent Dissolved Organic Matter (fDOM) (ECO)": "fdom",
}
ARRAY_FLAG_SUFFIX = " QC Aggregate Flag"
ARRAY_COLUMNS = tuple(ARRAY_VARIABLES.values())
ARRAY_SENTINEL_BELOW = -9000.0

# Reef sonde columns, generic sonde columns, and the kept weather-station columns.
REEF_WATER_COLUMNS = (
    "water_temp", "ph", "dissolved_oxygen_pct", "chlorophyll_rfu", "phycoerythrin_rfu",
    "turbidity", "nitrate", "specific_conductance",
)
GENERIC_WATER_COLUMNS = (
    "water_temp", "ph", "dissolved_oxygen", "chlorophyll", "phycocyanin", "turbidity", "nitrate",
)
WEATHER_COLUMNS = (
    "barometric_pressure", "wind_dir_avg", "wind_speed_avg", "wind_speed_max", "air_temp",
    "humidity", "rain_accumulation", "rain_duration", "rain_intensity", "rain_peak_intensity",
    "water_level", "solar_radiation",
)
EXTERNAL_WEATHER_COLUMNS = (
    "cloud_cover", "dew_point", "humidity", "precip_intensity", "precip_probability",
    "pressure_sea_level", "pressure_surface", "temperature", "temperature_apparent", "uv_index",
    "wind_direction", "wind_speed",
)
# Hourly aggregate per weather column; columns not listed take the mean, rain_duration is dropped.
WEATHER_HOURLY_RULES = {
    "wind_speed_max": "max",
    "rain_peak_intensity": "max",
    "rain_accumulation": "sum",
    "rain_duration": None,
}
# Weather columns a reef station takes from its backup station when the primary has none.
BACKUP_FILL_COLUMNS = ("air_temp", "humidity", "barometric_pressure", "wind_speed_avg", "rain_accumulation")


@dataclass(frozen=True)
class Rule:
    """One named hazard rule: a tier, the columns it reads and a predicate.

    A rule whose columns are absent from a table is skipped; a NULL input never
    matches (the predicate is coalesced to false).
    """

    tier: int
    name: str
    columns: tuple[str, ...]
    test: Callable[..., Column]
    phrase: str = ""

    def holds(self, cols: dict[str, Column]) -> Column:
        return F.coalesce(self.test(*[cols[c] for c in self.columns]), F.lit(False))


def below(x: float):
    return lambda c: c < x


def above(x: float):
    return lambda c: c > x


def outside(lo: float, hi: float):
    return lambda c: (c < lo) | (c > hi)


def half_open(lo: float, hi: float):
    """lo <= c < hi"""
    return lambda c: (c >= lo) & (c < hi)


def open_closed(lo: float, hi: float):
    """lo < c <= hi"""
    return lambda c: (c > lo) & (c <= hi)


def two_bands(lo1: float, hi1: float, lo2: float, hi2: float):
    """lo1 <= c < hi1, or lo2 < c <= hi2 (a low and a high warning band)."""
    return lambda c: ((c >= lo1) & (c < hi1)) | ((c > lo2) & (c <= hi2))


def within(*bands: tuple[float, float]):
    """lo <= c <= hi for any of the bands."""
    return lambda c: functools.reduce(operator.or_, [c.between(lo, hi) for lo, hi in bands])


def rain_and_turbidity(rain_over: float, turbidity_over: float):
    return lambda rain, turb: (rain > rain_over) & (turb > turbidity_over)


def _r(tier, name, column, test, phrase):
    return Rule(tier, name, (column,), test, phrase)


PIER_RULES = (
    _r(DANGER, "do_mgl", "dissolved_oxygen_mgl", below(2), "critically low dissolved oxygen"),
    _r(DANGER, "do_pct", "dissolved_oxygen_pct", below(30), "critically low oxygen saturation"),
    _r(DANGER, "ph", "ph", outside(6.5, 9), "pH outside the survivable range"),
    _r(DANGER, "water_temp", "water_temp", outside(8, 28), "extreme water temperature"),
    _r(DANGER, "salinity", "salinity", below(15), "very low salinity"),
    _r(CAUTION, "do_mgl", "dissolved_oxygen_mgl", half_open(2, 4), "low dissolved oxygen"),
    _r(CAUTION, "do_pct", "dissolved_oxygen_pct", half_open(30, 50), "low oxygen saturation"),
    _r(CAUTION, "ph", "ph", two_bands(6.5, 7.5, 8.3, 9), "pH outside the normal band"),
    _r(CAUTION, "water_temp", "water_temp", two_bands(8, 10, 24, 28), "unusual water temperature"),
    _r(CAUTION, "salinity", "salinity", half_open(15, 28), "reduced salinity"),
    _r(CAUTION, "chlorophyll_20", "chlorophyll", above(20), "elevated chlorophyll"),
    _r(CAUTION, "chlorophyll_40", "chlorophyll", above(40), "bloom-level chlorophyll"),
)

UPWELLING_RULES = (
    _r(DANGER, "do_pct", "dissolved_oxygen_pct", below(25), "critically low oxygen saturation"),
    _r(DANGER, "do_umol", "dissolved_oxygen_umol", below(60), "hypoxic oxygen concentration"),
    _r(DANGER, "ph", "ph", outside(7, 9), "pH outside the survivable range"),
    _r(DANGER, "water_temp", "water_temp", outside(6, 22), "extreme water temperature"),
    _r(DANGER, "salinity", "salinity", below(25), "very low salinity"),
    _r(DANGER, "nitrate", "nitrate", above(40), "extreme nitrate"),
    _r(DANGER, "fluorescence", "fluorescence", above(80), "extreme fluorescence"),
    _r(CAUTION, "do_pct", "dissolved_oxygen_pct", half_open(25, 50), "low oxygen saturation"),
    _r(CAUTION, "do_umol", "dissolved_oxygen_umol", half_open(60, 150), "low oxygen concentration"),
    _r(CAUTION, "ph", "ph", two_bands(7, 7.6, 8.3, 9), "pH outside the normal band"),
    _r(CAUTION, "water_temp", "water_temp", two_bands(6, 8, 18, 22), "unusual water temperature"),
    _r(CAUTION, "salinity", "salinity", half_open(25, 30), "reduced salinity"),
    _r(CAUTION, "nitrate", "nitrate", open_closed(15, 40), "high nitrate"),
    _r(CAUTION, "fluorescence", "fluorescence", open_closed(30, 80), "high fluorescence"),
    _r(CAUTION, "beam_attenuation", "beam_attenuation", above(40), "murky water"),
)

ARRAY_RULES = (
    _r(DANGER, "do_mgl", "dissolved_oxygen_mgl", below(2), "critically low dissolved oxygen"),
    _r(DANGER, "do_pct", "dissolved_oxygen_pct", below(30), "critically low oxygen saturation"),
    _r(DANGER, "ph", "ph", outside(6.5, 9), "pH outside the survivable range"),
    _r(DANGER, "water_temp", "water_temp", outside(8, 28), "extreme water temperature"),
    _r(DANGER, "salinity", "salinity", below(15), "very low salinity"),
    _r(DANGER, "turbidity", "turbidity", above(50), "extreme turbidity"),
    _r(CAUTION, "do_mgl", "dissolved_oxygen_mgl", half_open(2, 4), "low dissolved oxygen"),
    _r(CAUTION, "do_pct", "dissolved_oxygen_pct", half_open(30, 50), "low oxygen saturation"),
    _r(CAUTION, "ph", "ph", two_bands(6.5, 7.5, 8.3, 9), "pH outside the normal band"),
    _r(CAUTION, "water_temp", "water_temp", two_bands(8, 10, 24, 28), "unusual water temperature"),
    _r(CAUTION, "salinity", "salinity", half_open(15, 28), "reduced salinity"),
    _r(CAUTION, "chlorophyll_20", "chlorophyll", above(20), "elevated chlorophyll"),
    _r(CAUTION, "chlorophyll_40", "chlorophyll", above(40), "bloom-level chlorophyll"),
    _r(CAUTION, "chlorophyll_eco_20", "chlorophyll_eco", above(20), "elevated chlorophyll (optical)"),
    _r(CAUTION, "chlorophyll_eco_40", "chlorophyll_eco", above(40), "bloom-level chlorophyll (optical)"),
    _r(CAUTION, "turbidity", "turbidity", open_closed(20, 50), "high turbidity"),
    _r(CAUTION, "fdom", "fdom", above(50), "high dissolved organic matter"),
)

REEF_RULES = (
    _r(DANGER, "phycoerythrin", "phycoerythrin_rfu", above(100), "extreme phycoerythrin"),
    _r(DANGER, "do_pct", "dissolved_oxygen_pct", below(30), "critically low oxygen saturation"),
    _r(DANGER, "ph", "ph", outside(6, 9), "pH outside the survivable range"),
    _r(DANGER, "turbidity", "turbidity", above(150), "extreme turbidity"),
    _r(CAUTION, "phycoerythrin", "phycoerythrin_rfu", open_closed(50, 100), "high phycoerythrin"),
    _r(CAUTION, "do_pct", "dissolved_oxygen_pct", half_open(30, 70), "low oxygen saturation"),
    _r(CAUTION, "chlorophyll", "chlorophyll_rfu", above(20), "elevated chlorophyll"),
    _r(CAUTION, "ph", "ph", two_bands(6, 6.5, 8.5, 9), "pH outside the normal band"),
    _r(CAUTION, "turbidity", "turbidity", open_closed(50, 150), "high turbidity"),
    _r(CAUTION, "nitrate", "nitrate", above(10), "high nitrate"),
    _r(CAUTION, "conductance", "specific_conductance", below(30), "low specific conductance"),
    Rule(CAUTION, "after_rain", ("rain_cumulative_24h", "turbidity"), rain_and_turbidity(25, 30),
         "turbid water after heavy rain"),
)

GENERIC_RULES = (
    _r(DANGER, "phycocyanin", "phycocyanin", above(20), "extreme phycocyanin"),
    _r(DANGER, "do", "dissolved_oxygen", below(2), "critically low dissolved oxygen"),
    _r(DANGER, "ph", "ph", outside(6, 9), "pH outside the survivable range"),
    _r(DANGER, "turbidity", "turbidity", above(150), "extreme turbidity"),
    _r(CAUTION, "phycocyanin", "phycocyanin", open_closed(10, 20), "high phycocyanin"),
    _r(CAUTION, "do", "dissolved_oxygen", half_open(2, 5), "low dissolved oxygen"),
    _r(CAUTION, "chlorophyll", "chlorophyll", above(20), "elevated chlorophyll"),
    _r(CAUTION, "ph", "ph", two_bands(6, 6.5, 8.5, 9), "pH outside the normal band"),
    _r(CAUTION, "turbidity", "turbidity", open_closed(50, 150), "high turbidity"),
    _r(CAUTION, "nitrate", "nitrate", above(10), "high nitrate"),
    Rule(CAUTION, "after_rain", ("rain_cumulative_24h", "turbidity"), rain_and_turbidity(25, 50),
         "turbid water after heavy rain"),
)


# Published common thresholds, which hold for every kind of station.
COMMON_RULES = (
    _r(DANGER, "do_mgl", "dissolved_oxygen_mgl", below(5), "dissolved oxygen below the common limit"),
    _r(DANGER, "ph", "ph", outside(7, 8.5), "pH outside the common limits"),
    _r(DANGER, "chlorophyll", "chlorophyll", above(50), "chlorophyll above the common limit"),
    _r(DANGER, "nitrate", "nitrate", above(35), "nitrate above the common limit"),
    _r(CAUTION, "do_mgl", "dissolved_oxygen_mgl", within((5, 6.5)), "dissolved oxygen near the common limit"),
    _r(CAUTION, "ph", "ph", within((7, 7.5), (8.3, 8.5)), "pH near the common limits"),
    _r(CAUTION, "chlorophyll", "chlorophyll", within((20, 50)), "chlorophyll near the common limit"),
    _r(CAUTION, "nitrate", "nitrate", within((25, 35)), "nitrate near the common limit"),
)
COMMON_COLUMNS = ("dissolved_oxygen_mgl", "ph", "chlorophyll", "nitrate")


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns get which history features (row offsets on the hourly grid)."""

    lag_columns: tuple[str, ...]
    lags: tuple[int, ...]
    mean_columns: tuple[str, ...]
    std_columns: tuple[str, ...]
    std_windows: tuple[int, ...]
    min_columns: tuple[str, ...]
    max_columns: tuple[str, ...]
    diff_columns: tuple[str, ...]
    diff_name: str = "diff"
    windows: tuple[int, ...] = (6, 12, 24, 48)
    diffs: tuple[int, ...] = (1, 6, 24)
    cyclic: tuple[str, ...] = ()


_PIER_MEAN = ("water_temp", "ph", "dissolved_oxygen_pct", "dissolved_oxygen_mgl", "chlorophyll",
              "salinity", "conductivity")
PIER_FEATURES = FeatureSpec(
    lag_columns=PIER_COLUMNS,
    lags=(1, 6, 12, 24, 48),
    mean_columns=_PIER_MEAN,
    std_columns=_PIER_MEAN,
    std_windows=(12, 24, 48),
    min_columns=("dissolved_oxygen_pct", "dissolved_oxygen_mgl", "ph", "chlorophyll"),
    max_columns=("dissolved_oxygen_pct", "dissolved_oxygen_mgl", "ph", "chlorophyll"),
    diff_columns=("water_temp", "ph", "dissolved_oxygen_pct", "dissolved_oxygen_mgl", "chlorophyll",
                  "salinity", "pressure"),
    cyclic=("hour", "day_of_week", "month", "day_of_year"),
)

_UPWELLING_LAG = ("water_temp", "ph", "dissolved_oxygen_pct", "dissolved_oxygen_umol", "nitrate",
                  "salinity", "fluorescence", "beam_attenuation", "tide_height")
UPWELLING_FEATURES = FeatureSpec(
    lag_columns=_UPWELLING_LAG,
    lags=(1, 6, 12, 24),
    mean_columns=_UPWELLING_LAG,
    std_columns=_UPWELLING_LAG,
    std_windows=(6, 12, 24, 48),
    min_columns=_UPWELLING_LAG,
    max_columns=_UPWELLING_LAG,
    diff_columns=_UPWELLING_LAG,
    diff_name="roc",
    cyclic=("hour", "month"),
)

_WEATHER_LAG = ("turbidity", "rain_accumulation", "rain_intensity", "water_temp", "dissolved_oxygen",
                "ph", "chlorophyll", "phycocyanin", "nitrate", "tide_height", "wind_speed_avg",
                "barometric_pressure")
_WEATHER_MEAN = tuple(c for c in _WEATHER_LAG if c not in ("ph", "nitrate", "tide_height")) + ("humidity",)
WEATHER_FEATURES = FeatureSpec(
    lag_columns=_WEATHER_LAG,
    lags=(1, 6, 12, 24, 48),
    mean_columns=_WEATHER_MEAN,
    std_columns=_WEATHER_MEAN,
    std_windows=(12, 24, 48),
    min_columns=(),
    max_columns=("turbidity", "rain_intensity", "wind_speed_avg"),
    diff_columns=("turbidity", "water_temp", "barometric_pressure", "dissolved_oxygen", "ph", "tide_height"),
    cyclic=("hour", "day_of_week", "day_of_year"),
)

# Same-hour measurements kept out of weather-set model inputs (only history is allowed in).
WEATHER_CURRENT_READINGS = (
    "turbidity", "rain_accumulation", "rain_intensity", "water_temp", "dissolved_oxygen", "ph",
    "chlorophyll", "phycocyanin", "nitrate", "tide_height", "wind_speed_avg", "barometric_pressure",
    "humidity", "air_temp", "rain_cumulative_24h",
)

# Core parameters the regime clustering works on.
CLUSTER_COLUMNS = ("water_temp", "ph", "dissolved_oxygen_pct", "chlorophyll", "salinity")
UPWELLING_CLUSTER_COLUMNS = ("water_temp", "ph", "dissolved_oxygen_pct", "nitrate", "salinity", "fluorescence")
