"""Rule-based hazard labels, rule trigger counts, and label explanations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brinescope.profiles import CAUTION, DANGER, LABEL_NAMES, Rule

# How many decimals a quoted value gets in an explanation.
QUOTE_DECIMALS = {"ph": 2}


def applicable(rules: Sequence[Rule], columns: Sequence[str]) -> list[Rule]:
    """Rules whose input columns all exist in the table (the others are skipped)."""
    present = set(columns)
    return [r for r in rules if all(c in present for c in r.columns)]


def _cols(rule: Rule) -> dict[str, Column]:
    return {c: F.col(c) for c in rule.columns}


def any_rule(rules: Sequence[Rule], tier: int) -> Column:
    tests = [r.holds(_cols(r)) for r in rules if r.tier == tier]
    out = F.lit(False)
    for t in tests:
        out = out | t
    return out


def label_expr(rules: Sequence[Rule], columns: Sequence[str]) -> Column:
    """2 if any DANGER rule holds, else 1 if any CAUTION rule holds, else 0."""
    rules = applicable(rules, columns)
    return (
        F.when(any_rule(rules, DANGER), F.lit(DANGER))
        .when(any_rule(rules, CAUTION), F.lit(CAUTION))
        .otherwise(F.lit(0))
        .cast("int")
    )


def classify(df: DataFrame, rules: Sequence[Rule], label_col: str = "safety_label") -> DataFrame:
    """Add the ordinal hazard label.  A NULL value matches no rule, so an empty hour is SAFE."""
    return df.withColumn(label_col, label_expr(rules, df.columns))


def trigger_counts(df: DataFrame, rules: Sequence[Rule], keys: Sequence[str]) -> DataFrame:
    """Rows matching each rule per key, whatever the final label; zero counts omitted.

    One aggregate of count_if() per rule, then unpivoted to (tier, rule, hours).
    """
    rules = applicable(rules, df.columns)
    aggs = [F.count_if(r.holds(_cols(r))).alias(f"_r{i}") for i, r in enumerate(rules)]
    wide = df.groupBy(*keys).agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(LABEL_NAMES[r.tier]).alias("tier"), F.lit(r.name).alias("rule"),
                 F.col(f"_r{i}").alias("hours"))
        for i, r in enumerate(rules)
    ])).alias("_t")
    return (wide.select(*keys, stack).select(*keys, "_t.*").where(F.col("hours") > 0))


def _quote(col: str) -> Column:
    d = QUOTE_DECIMALS.get(col, 1)
    return F.format_string(f"%.{d}f", F.bround(F.col(col), d))


def explain(df: DataFrame, rules: Sequence[Rule], label_col: str = "safety_label",
            safe_text: str = "All monitored parameters are within safe ranges.",
            no_reason_text: str = "No single rule explains this label.") -> DataFrame:
    """Add reason_count and explanation: one phrase per rule of the row's own tier that holds.

    Values are rounded half-to-even before formatting, so the quoted figure is
    the correctly rounded one.
    """
    rules = applicable(rules, df.columns)
    lab = F.col(label_col)
    phrases, counts = [], []
    for r in rules:
        fired = r.holds(_cols(r)) & (lab == r.tier)
        quoted = F.concat_ws(", ", *[F.concat(F.lit(f"{c} = "), _quote(c)) for c in r.columns])
        phrases.append(F.when(fired, F.concat(F.lit(f"{LABEL_NAMES[r.tier]}: {r.phrase} ("), quoted, F.lit(")"))))
        counts.append(F.when(fired, 1).otherwise(0))
    count = sum(counts[1:], counts[0]) if counts else F.lit(0)
    text = F.concat_ws("; ", *phrases) if phrases else F.lit("")
    explanation = (
        F.when(lab == 0, F.lit(safe_text))
        .when(text == "", F.lit(no_reason_text))
        .otherwise(text)
    )
    return df.withColumns({"reason_count": count.cast("int"), "explanation": explanation})


def episodes_of(hours: DataFrame, key: str = "station_id") -> DataFrame:
    """Longest runs of hours with a label above 0, each hour one after the last.

    The hour's number less its rank is the same throughout a run, so runs are plain groups.
    """
    unsafe = hours.where(F.col("safety_label") > 0)
    number = F.floor(F.unix_seconds("hour") / 3600)
    run = number - F.row_number().over(Window.partitionBy(key).orderBy("hour"))
    return unsafe.withColumn("_run", run).groupBy(key, "_run").agg(
        F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"), F.count("*").alias("hours"),
        F.count_if(F.col("safety_label") == 2).alias("danger_hours"), F.max("safety_label").alias("worst_label"),
    ).drop("_run")
