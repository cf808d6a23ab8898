"""Per-meter least-squares regression for base level, drift and daily seasonality.

    value = base_level + drift * t + sine_term * sin(2 pi t) + cosine_term * cos(2 pi t)

The fit needs only means and covariances, which Spark partially aggregates before the shuffle,
so a meter's readings are never collected in one place.
"""

import math
from collections.abc import Sequence
from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    cos,
    count,
    covar_pop,
    datediff,
    lit,
    sin,
    try_divide,
    unix_micros,
    when,
)

from gridtally.functions.time import DAY, to_micros, start_of_day, period_offset
from gridtally.functions.values import bit_mask
from gridtally.plans.readings import get_current_values, is_plausible
from gridtally.sources.inputs import Inputs

# Meters below any of these thresholds are skipped, as their coefficients are not identifiable.
MIN_READINGS, MIN_DATES, MIN_HOURS = 96, 3, 12


def fit_baselines(readings: DataFrame, first: date, last: date) -> DataFrame:
    """Fit baselines to plausible values from `first` through `last`; t is days since `first`."""
    elapsed = unix_micros("reading_timestamp") - unix_micros(start_of_day(lit(first)))
    angle = period_offset("reading_timestamp", DAY) * (2 * math.pi / to_micros(DAY))
    terms = {
        "drift": elapsed / to_micros(DAY),
        "sine_term": sin(angle),
        "cosine_term": cos(angle),
    }
    samples = readings.filter(is_plausible() & col("reading_date").between(first, last))
    samples = samples.withColumns({**terms, "y": col("reading_value")})

    day_offset = datediff("reading_date", lit(first))
    date_masks = [
        when(
            day_offset.between(start, start + 63), bit_mask(day_offset - start)
        ).otherwise(0)
        for start in range(0, (last - first).days + 1, 64)
    ]
    pairs = list(combinations_with_replacement(sorted([*terms, "y"]), 2))
    moments = samples.groupBy("meter_id").agg(
        count("*").alias("readings"),
        sum(bit_count(bit_or(mask)) for mask in date_masks).alias("dates"),
        bit_count(bit_or(bit_mask("reading_hour"))).alias("hours"),
        *[avg(name).alias(f"mean_{name}") for name in (*terms, "y")],
        *[covar_pop(a, b).alias(f"{a}_by_{b}") for a, b in pairs],
    )
    has_enough_data = (
        (col("readings") >= MIN_READINGS)
        & (col("dates") >= MIN_DATES)
        & (col("hours") >= MIN_HOURS)
    )

    def get_covariances(name: str) -> list[Column]:
        return [col("_by_".join(sorted([name, term]))) for term in terms]

    slopes = _solve_linear_system(
        [get_covariances(term) for term in terms], get_covariances("y")
    )
    intercept = col("mean_y") - sum(col(term) * col(f"mean_{term}") for term in terms)
    fitted = moments.filter(has_enough_data).withColumns(
        dict(zip(terms, slopes, strict=True))
    )
    return fitted.select("meter_id", "readings", intercept.alias("base_level"), *terms)


def _solve_linear_system(
    columns: Sequence[Sequence[Column]], rhs: Sequence[Column]
) -> list[Column]:
    """Solve a 3x3 linear system using Cramer's rule."""
    det = _determinant(*columns)
    return [
        try_divide(_determinant(*columns[:i], rhs, *columns[i + 1 :]), det)
        for i in range(3)
    ]


def _determinant(
    a: Sequence[Column], b: Sequence[Column], c: Sequence[Column]
) -> Column:
    return sum(a[i] * (b[i - 2] * c[i - 1] - b[i - 1] * c[i - 2]) for i in range(3))


def meter_baseline_fit(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 2, 26),
    last: date = date(2024, 3, 7),
) -> DataFrame:
    """Fit each meter's level, drift and daily seasonality over the baseline period."""
    return fit_baselines(
        get_current_values(Inputs(spark, data_dir).deliveries()), first, last
    )
