"""Left joins that enrich facts with dimension rows.

No broadcast hints are used, because dimensions grow with the fleet. Spark broadcasts a side that
is under its size threshold and shuffles otherwise. For skewed join keys, use `salted_lookup_join`,
or salt the inputs of several joins once with `salt_skewed_keys`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, least, sequence

from gridtally.functions.values import all_of
from gridtally.operators.parcels import BUCKET
from gridtally.operators.skew import (
    SALT,
    SliceBoundaries,
    find_slice_boundaries,
    get_large_group_threshold,
    salt_skewed_keys,
)

# Each fact is compared with every interval for its key, so keys over this limit are sliced by time.
_INTERVALS_PER_KEY = 1_000


def lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join `facts` to `dimension` on `keys`, keeping unmatched facts with nulls."""
    payload_cols = [name for name in dimension.columns if name not in keys]
    return facts.join(dimension, list(keys), "left").select(
        *facts.columns, *payload_cols
    )


def salted_lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a `lookup_join` with salting to handle skewed join keys, including null."""
    facts, dimension = salt_skewed_keys(facts, [dimension], keys)
    return lookup_join(facts, dimension, [*keys, SALT]).drop(SALT)


def interval_join(
    facts: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Left join `facts` to `intervals` on `keys` and `start_col <= time_col < end_col`.

    Unmatched facts are kept with nulls. The interval's keys and bounds are dropped.
    """
    if not keys:
        raise ValueError(
            "An interval join needs an equality key, or it would compare all pairs."
        )
    payload_cols = [
        name for name in intervals.columns if name not in (*keys, start_col, end_col)
    ]
    output_cols = [f"fact.`{name}`" for name in facts.columns] + [
        f"span.`{name}`" for name in payload_cols
    ]
    intervals = intervals.filter(col(start_col) < col(end_col))

    if boundaries := _find_time_boundaries(
        intervals, [key for key in keys if key not in (SALT, BUCKET)], start_col
    ):
        facts = boundaries.locate(facts, _slice=("time", [time_col])).fillna(
            {"_slice": 0}
        )
        intervals, keys = _replicate_across_slices(
            intervals, boundaries, start_col, end_col
        ), [*keys, "_slice"]

    keys_match = all_of(col(f"fact.`{key}`") == col(f"span.`{key}`") for key in keys)
    timestamp = col(f"fact.`{time_col}`")
    in_interval = (col(f"span.`{start_col}`") <= timestamp) & (
        timestamp < col(f"span.`{end_col}`")
    )
    joined = facts.alias("fact").join(
        intervals.alias("span"), keys_match & in_interval, "left"
    )
    return joined.select(*output_cols)


def overlap_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Inner join overlapping intervals on `keys`, returning the bounds of each overlap.

    Keys with many intervals on the right side are split into time slices and joined per slice.
    """
    output_cols = list(dict.fromkeys(left.columns + right.columns))
    overlap_start = greatest(f"left.{start_col}", f"right.{start_col}")
    overlap_end = least(f"left.{end_col}", f"right.{end_col}")
    overlaps = overlap_start < overlap_end
    if boundaries := _find_time_boundaries(right, keys, start_col):
        left, right = (
            _replicate_across_slices(side, boundaries, start_col, end_col)
            for side in (left, right)
        )
        # To avoid duplicates, keep each pair only in the slice where its overlap begins.
        overlaps &= col("_slice") == greatest("left._first", "right._first")
        keys = [*keys, "_slice"]
    pairs = left.alias("left").join(right.alias("right"), list(keys)).filter(overlaps)
    overlap_bounds = {
        start_col: overlap_start.alias(start_col),
        end_col: overlap_end.alias(end_col),
    }
    return pairs.select(*[overlap_bounds.get(name, name) for name in output_cols])


def _find_time_boundaries(
    intervals: DataFrame, keys: Sequence[str], start_col: str
) -> SliceBoundaries | None:
    limit = min(_INTERVALS_PER_KEY, get_large_group_threshold(intervals.sparkSession))
    return find_slice_boundaries(intervals, keys, {"time": [start_col]}, limit)


def _replicate_across_slices(
    intervals: DataFrame, boundaries: SliceBoundaries, start_col: str, end_col: str
) -> DataFrame:
    """Replicate each interval for every `_slice` it spans, from `_first` to `_last`."""
    return (
        boundaries.locate(
            intervals, _first=("time", [start_col]), _last=("time", [end_col])
        )
        .fillna({"_first": 0, "_last": 0})
        .withColumn("_slice", explode(sequence("_first", "_last")))
    )
