"""Feature tables built from the hourly grid: history, calendar, interactions, tide state.

Columns are added with a few wide withColumns() calls so the plan stays flat, and
features whose inputs are absent are skipped while the plan is built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinescope import profiles as P
from brinescope.functions.calendar import calendar_columns, cyclic_columns
from brinescope.functions.stats import deviation, safe_div
from brinescope.operators import windows as W
from brinescope.operators.history import Wanted, with_history

KEYS = ("station_id",)
ORDER = "hour"


def _present(cols, df: DataFrame, exclude=()) -> list[str]:
    have = set(df.columns)
    return [c for c in cols if c in have and c not in exclude]


def history_columns(df: DataFrame, spec: P.FeatureSpec, keys=KEYS, order=ORDER, exclude=()) -> dict[str, Column]:
    """Lags, changes and trailing mean / std / min / max of the spec's columns."""
    keys = list(keys)
    out: dict[str, Column] = {}
    out.update(W.lag_columns(_present(spec.lag_columns, df, exclude), spec.lags, keys, order))
    out.update(W.rolling_columns(_present(spec.mean_columns, df, exclude), spec.windows, keys, order, "mean"))
    out.update(W.rolling_columns(_present(spec.std_columns, df, exclude), spec.std_windows, keys, order, "std"))
    out.update(W.rolling_columns(_present(spec.min_columns, df, exclude), spec.windows, keys, order, "min"))
    out.update(W.rolling_columns(_present(spec.max_columns, df, exclude), spec.windows, keys, order, "max"))
    out.update(W.diff_columns(_present(spec.diff_columns, df, exclude), spec.diffs, keys, order, spec.diff_name))
    return out


def _history(df: DataFrame, spec: P.FeatureSpec, exclude=()) -> dict[str, Wanted]:
    """What history_columns makes, in the same order, as figures for with_history."""
    parts = [("lag", "lag", spec.lag_columns, spec.lags), ("mean", "rolling_mean", spec.mean_columns, spec.windows),
             ("std", "rolling_std", spec.std_columns, spec.std_windows), ("min", "rolling_min", spec.min_columns, spec.windows),
             ("max", "rolling_max", spec.max_columns, spec.windows), ("change", spec.diff_name, spec.diff_columns, spec.diffs)]
    return {f"{c}_{name}_{n}h": (figure, c, n) for figure, name, columns, each in parts for c in _present(columns, df, exclude) for n in each}


def pier_interactions(df: DataFrame) -> dict[str, Column]:
    c = F.col
    return {
        "temp_salinity_interaction": c("water_temp") * c("salinity"),
        "chlor_do_ratio": safe_div(c("chlorophyll"), c("dissolved_oxygen_pct") + 1),
        "chlor_temp_interaction": c("chlorophyll") * c("water_temp") / 20,
        "do_saturation_deviation": F.abs(c("dissolved_oxygen_pct") - 100),
        "ph_deviation": F.abs(c("ph") - 8.1),
        "salinity_anomaly": c("salinity") - 33.5,
    }


def upwelling_interactions(df: DataFrame) -> dict[str, Column]:
    c = F.col
    return {
        "temp_do_interaction": c("water_temp") * c("dissolved_oxygen_pct"),
        "ph_temp_interaction": c("ph") * c("water_temp"),
        "salinity_temp_product": c("salinity") * c("water_temp"),
        "nitrate_fluor_ratio": safe_div(c("nitrate"), c("fluorescence")),
        "fluor_do_ratio": safe_div(c("fluorescence"), c("dissolved_oxygen_pct")),
        "turbidity_algae_ratio": safe_div(c("beam_attenuation"), c("fluorescence")),
    }


def weather_interactions(df: DataFrame) -> dict[str, Column]:
    """Weather-set interaction terms whose inputs exist."""
    c = F.col
    terms = {
        "temp_humidity_interaction": (("air_temp", "humidity"), lambda: c("air_temp") * c("humidity") / 100),
        "rain_wind_interaction": (("rain_intensity", "wind_speed_avg"), lambda: c("rain_intensity") * c("wind_speed_avg")),
        "tide_temp_interaction": (("water_temp", "tide_height"), lambda: safe_div(c("water_temp"), c("tide_height") + 0.5)),
        "chlor_temp_interaction": (("chlorophyll", "water_temp"), lambda: c("chlorophyll") * c("water_temp") / 25),
    }
    have = set(df.columns)
    return {name: fn() for name, (needs, fn) in terms.items() if all(n in have for n in needs)}


def with_station_moments(df: DataFrame, cols: Sequence[str], keys=KEYS, quartiles=()) -> DataFrame:
    """df with the whole-series mean and sample std (and exact quartiles) of each station, from one aggregate joined back.

    The hourly series of a station is bounded by its hours.
    """
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"_mean_{c}"), deviation(F.col(c)).alias(f"_std_{c}")]
    for c in quartiles:
        aggs += [F.percentile(F.col(c), [0.25, 0.75]).alias(f"_q_{c}")]
    return df.join(df.groupBy(*keys).agg(*aggs), list(keys), "left")


def _without_moments(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(("_mean_", "_std_", "_q_"))])


def _tide_state_columns(change: Column) -> dict[str, Column]:
    th = F.col("tide_height")
    return {
        "tide_change": change,
        "is_flooding": F.when(change > 0, 1).otherwise(0),
        "is_ebbing": F.when(change < 0, 1).otherwise(0),
        "tide_above_mean": th - F.col("_mean_tide_height"),
        "is_low_tide": F.when(th < F.col("_q_tide_height")[0], 1).otherwise(0),
        "is_high_tide": F.when(th > F.col("_q_tide_height")[1], 1).otherwise(0),
    }


def tide_state(df: DataFrame, keys=KEYS, order=ORDER) -> DataFrame:
    """tide_change, flooding / ebbing flags, level against the station mean and quartiles."""
    out = with_station_moments(df, ["tide_height"], keys, quartiles=["tide_height"])
    th = F.col("tide_height")
    return _without_moments(out.withColumns(_tide_state_columns(th - F.lag(th, 1).over(W.spec(list(keys), order)))))


def tide_interactions() -> dict[str, Column]:
    return {
        "tide_temp_interaction": F.col("tide_height") * F.col("water_temp"),
        "tide_nitrate_interaction": F.col("tide_height") * F.col("nitrate"),
    }


INDEX_COLUMNS = ("water_temp", "nitrate", "ph")


def _index_column() -> Column:
    z = {c: safe_div(F.col(c) - F.col(f"_mean_{c}"), F.col(f"_std_{c}")) for c in INDEX_COLUMNS}
    return -z["water_temp"] + z["nitrate"] - z["ph"]


def upwelling_index(df: DataFrame, keys=KEYS) -> DataFrame:
    """-z(water_temp) + z(nitrate) - z(ph) with whole-series station mean and sample std."""
    return _without_moments(with_station_moments(df, INDEX_COLUMNS, keys).withColumn("upwelling_index", _index_column()))


def pier_features(df: DataFrame, keys=KEYS, order=ORDER) -> DataFrame:
    """Pier feature table: calendar parts, weekend flag, history, interactions, cyclic time."""
    cal = calendar_columns(F.col(order), ("hour_of_day", "day_of_week", "month", "day_of_year", "is_weekend"))
    out = df.withColumns(cal)
    made = with_history(out, keys, order, _history(out, P.PIER_FEATURES))
    return made.withColumns(pier_interactions(out) | cyclic_columns(P.PIER_FEATURES.cyclic, out.columns))


def upwelling_features(df: DataFrame, keys=KEYS, order=ORDER) -> DataFrame:
    """Upwelling feature table (about 250 columns)."""
    parts = ("hour_of_day", "day_of_week", "month", "day_of_year", "is_day", "season")
    out = with_station_moments(df, ["tide_height", *INDEX_COLUMNS], keys, quartiles=["tide_height"])
    out = out.withColumns(calendar_columns(F.col(order), parts))
    out = out.withColumns(cyclic_columns(P.UPWELLING_FEATURES.cyclic, out.columns))

    anomalies = {f"{c}_{figure}": (figure, c, 24) for c in _present(P.UPWELLING_FEATURES.lag_columns, out) for figure in ("anomaly", "zscore")}
    made = with_history(out, keys, order, _history(out, P.UPWELLING_FEATURES) | anomalies | {"tide_change": ("change", "tide_height", 1)})
    feats = _tide_state_columns(F.col("tide_change")) | upwelling_interactions(out) | tide_interactions() | {"upwelling_index": _index_column()}
    return _without_moments(made.withColumns(feats))


def weather_features(df: DataFrame, keys=KEYS, order=ORDER, target: str | None = "safety_label") -> DataFrame:
    """Weather-driven feature table: history, rain accumulation, days since rain, interactions, cyclic time."""
    keys = list(keys)
    wanted, rain = _history(df, P.WEATHER_FEATURES, (target,) if target else ()), {}
    if "rain_accumulation" in df.columns:
        wanted |= {f"rain_cumulative_{n}h": ("sum", "rain_accumulation", n) for n in (24, 48, 168)}
        rain = W.days_since_event(F.col("rain_accumulation") > 10, keys, order)
    made = with_history(df.withColumns(rain), keys, order, wanted)
    feats = weather_interactions(df) | cyclic_columns(P.WEATHER_FEATURES.cyclic, df.columns)
    return made.withColumns(feats).select(*dict.fromkeys([*df.columns, *wanted, *rain, *feats]))
