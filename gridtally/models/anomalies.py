"""Unsupervised anomaly scoring for meter-days.

Several signals compare each day with the same meter's other days. Each signal is normalised so
that 0 is the fleet median and 1 is the fleet's 90th percentile, which allows signals with
different units to be combined.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    count,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from gridtally.functions.time import HOUR, is_weekend, start_of_day, add_duration
from gridtally.models.features import DAY_PARTS, compute_meter_day_features
from gridtally.operators.joins import lookup_join
from gridtally.plans.enrichment import with_latest_region
from gridtally.plans.factors import FACTOR_KEY, get_max_factors
from gridtally.plans.readings import get_current_values
from gridtally.scratch import materialize_lookup, materialize
from gridtally.sources.inputs import Inputs

# Voltage multipliers expected in normal operation.
USUAL_FACTORS = (1, 2, 3)

# Minimum normalisation scale per signal. Without this floor, a signal that is zero for nearly
# the whole fleet would make any nonzero value look extreme.
_MIN_SIGNAL_SCALES = {
    "level": 0.05,
    "shape": 0.05,
    "erratic": 0.03,
    "stuck": 0.03,
    "implausible": 0.05,
    "missing": 0.5,
    "factor": 0.5,
}


def compute_anomaly_scores(
    readings: DataFrame, factors: DataFrame, topology: DataFrame
) -> DataFrame:
    """Compute `anomaly_score`, `main_signal` and per-signal scores for meter-days with readings.

    Normal days score below about 2. `main_signal` is null when the score is 0.
    """
    signals = materialize(_compute_signals(readings, factors, topology))
    percentiles = signals.agg(
        *[
            percentile_approx(name, [0.5, 0.9]).alias(name)
            for name in _MIN_SIGNAL_SCALES
        ]
    ).first()

    def normalise_signal(name: str) -> Column:
        median, p90 = percentiles[name] or (0.0, 0.0)
        scale = max(p90 - median, _MIN_SIGNAL_SCALES[name])
        return greatest((F.col(name) - median) / scale, lit(0.0))

    signal_scores = {name: normalise_signal(name) for name in _MIN_SIGNAL_SCALES}
    score = sqrt(sum(col * col for col in signal_scores.values()))
    top_signal = greatest(
        *[
            struct(col.alias("part"), lit(name).alias("name"))
            for name, col in signal_scores.items()
        ]
    )
    return signals.select(
        *FACTOR_KEY,
        "region",
        score.alias("anomaly_score"),
        when(score > 0, top_signal["name"]).alias("main_signal"),
        *[col.alias(f"{name}_score") for name, col in signal_scores.items()],
    )


def _compute_signals(
    readings: DataFrame, factors: DataFrame, topology: DataFrame
) -> DataFrame:
    noon = add_duration(start_of_day("reading_date"), 12 * HOUR)
    daily_features = materialize(compute_meter_day_features(readings)).withColumn(
        "noon", noon
    )
    day_type_window = Window.partitionBy("meter_id", is_weekend("reading_date"))
    coverage = F.col("coverage")

    def baseline(name: str) -> Column:
        return F.median(when(coverage >= 0.5, F.col(name))).over(day_type_window)

    shape_changes = array_compact(
        array(*[F.abs(F.col(p) - baseline(p)) for p in DAY_PARTS])
    )
    deviations = materialize(
        with_latest_region(daily_features, topology, "noon").withColumns(
            {
                "level_change": log(F.col("level") / baseline("level")),
                "shape_change": array_max(shape_changes),
                "roughness_change": F.col("roughness") - baseline("roughness"),
            }
        )
    )
    # Subtract region-wide effects, such as weather or holidays, which are not meter anomalies.
    regional_changes = deviations.groupBy("region", "reading_date").agg(
        when(count("*") >= 10, percentile_approx("level_change", 0.5)).alias(
            "common_change"
        )
    )
    deviations = lookup_join(
        deviations, materialize_lookup(regional_changes), ["region", "reading_date"]
    )
    residual_change = F.col("level_change") - coalesce("common_change", lit(0.0))
    is_usual_factor = coalesce(
        F.col("voltage_multiplier").isin(*USUAL_FACTORS), lit(False)
    )
    # Down-weight incomplete days, since missing hours alone shift the mean and shape.
    coverage_weight = coverage**4
    return lookup_join(deviations, get_max_factors(factors), FACTOR_KEY).select(
        *FACTOR_KEY,
        "region",
        (F.abs(residual_change) * coverage_weight).alias("level"),
        (F.col("shape_change") * coverage_weight).alias("shape"),
        (F.col("roughness_change") * coverage).alias("erratic"),
        (F.col("repeat_share") * coverage).alias("stuck"),
        (F.col("implausible_share") * greatest(coverage, lit(0.25))).alias(
            "implausible"
        ),
        (1 - coverage).alias("missing"),
        (~is_usual_factor).cast("double").alias("factor"),
    )


def meter_day_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every meter-day to help field crews find tampering and unknown fault types."""
    inputs = Inputs(spark, data_dir)
    factors = inputs.table("meter_voltage")
    topology = inputs.table("meter_topology")
    return compute_anomaly_scores(
        get_current_values(inputs.deliveries()), factors, topology
    )
