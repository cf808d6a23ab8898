"""Running aggregates and runs of equal values, over groups of any size.

A Spark window processes each group in a single task. These operators use a plain window when all
groups are small. Large groups are split into slices that are processed in parallel, and only the
per-slice summaries are combined.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count_if,
    desc,
    equal_null,
    first,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from gridtally.functions.values import ColumnOrName, as_column, is_distinct_from
from gridtally.operators.skew import (
    repartition_by_size,
    get_large_group_threshold,
    with_slices,
)

Aggregate = Callable[[ColumnOrName], Column]

# Sort direction and upper bound of each window frame. Spark recomputes an unbounded-following
# frame for every row, so "after" sorts in descending order instead.
_FRAMES = {"before": (asc, -1), "through": (asc, 0), "after": (desc, -1)}


class RunningAggregate(NamedTuple):
    """An `F.sum`, `F.min` or `F.max` aggregate of a value over a window frame.

    `frame` is "before", "after" or "through" the current row, or "whole" for the entire group.
    """

    aggregate: Aggregate
    value: ColumnOrName
    frame: str


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    largest_group: int | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates. `order` must be unique within each group.

    Pass an upper bound on group size as `largest_group` to skip skew detection when it is small.
    """
    all_groups_small = (
        largest_group is not None
        and largest_group <= get_large_group_threshold(rows.sparkSession)
    )
    sliced = None if all_groups_small else with_slices(rows, keys, order)
    values = {name: as_column(spec.value) for name, spec in columns.items()}
    if sliced is None:
        return _aggregate_frames(rows.withColumns(values), keys, order, columns)
    sliced = sliced.withColumns({**values, "_side": lit(0)})
    with_summaries = sliced.unionByName(
        _build_slice_summary_rows(sliced, keys, columns), allowMissingColumns=True
    )
    result = _aggregate_frames(
        with_summaries, [*keys, "_slice"], ["_side", *order], columns
    )
    return result.filter(col("_side") == 0).drop("_slice", "_side")


def find_equal_value_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    value_col: str,
    end_col: str | None = None,
    min_rows: int = 1,
) -> DataFrame:
    """Return one row per run of at least `min_rows` consecutive equal values, including nulls.

    The result has the keys, `value_col`, `run_rows`, `run_start` (the first row's `order`) and
    `run_end` (the last row's `end_col`, which defaults to `order`).
    """
    sliced = with_slices(rows, keys, [order])
    single_row_run = {
        "run_start": col(order),
        "run_end": col(end_col or order),
        "run_rows": lit(1),
    }
    meets_min_rows = col("run_rows") >= min_rows
    if sliced is None:
        partitioned = repartition_by_size(rows, *keys) if keys else rows
        return _merge_adjacent_runs(
            partitioned.withColumns(single_row_run), keys, value_col
        ).filter(meets_min_rows)

    sliced = repartition_by_size(sliced, *keys, "_slice")
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("run_start")
    is_boundary_run = lag("run_rows").over(slice_window).isNull() | (
        lead("run_rows").over(slice_window).isNull()
    )
    # Only a slice's first and last runs can cross a boundary, so only those are merged across slices.
    partial_runs = (
        _merge_adjacent_runs(
            sliced.withColumns(single_row_run), [*keys, "_slice"], value_col
        )
        .withColumn("_open_ended", is_boundary_run & isnotnull("_slice"))
        .filter(col("_open_ended") | meets_min_rows)
        .withColumn("_stays_in", when(~col("_open_ended"), col("_slice")))
    )
    runs = _merge_adjacent_runs(
        partial_runs, [*keys, "_stays_in"], value_col, across="_slice"
    )
    return runs.filter(meets_min_rows).drop("_stays_in")


def _build_window_spec(
    keys: Sequence[str], order: Sequence[str], frame: str
) -> WindowSpec:
    window = Window.partitionBy(*keys)
    if frame == "whole":
        return window
    direction, frame_end = _FRAMES[frame]
    return window.orderBy(*map(direction, order)).rowsBetween(
        Window.unboundedPreceding, frame_end
    )


def _aggregate_frames(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    return rows.withColumns(
        {
            name: spec.aggregate(name).over(_build_window_spec(keys, order, spec.frame))
            for name, spec in columns.items()
        }
    )


def _build_slice_summary_rows(
    sliced: DataFrame, keys: Sequence[str], columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Build two summary rows per slice, aggregating its group's preceding and following slices."""
    slice_totals = (
        sliced.filter(isnotnull("_slice"))
        .groupBy(*keys, "_slice")
        .agg(*[spec.aggregate(name).alias(name) for name, spec in columns.items()])
    )
    summaries = {
        f"_{frame}": struct(
            lit(side).alias("_side"),
            *[
                spec.aggregate(name)
                .over(_build_window_spec(keys, ["_slice"], frame))
                .alias(name)
                for name, spec in columns.items()
            ],
        )
        for frame, side in (("before", -1), ("after", 1))
    }
    return slice_totals.withColumns(summaries).select(
        *keys, "_slice", inline(array(*summaries))
    )


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], value_col: str, across: str | None = None
) -> DataFrame:
    """Merge adjacent runs with equal values. If `across` is set, merge only where it changes."""
    window = Window.partitionBy(*keys).orderBy("run_start")
    is_new_run = is_distinct_from(value_col, lag(value_col).over(window))
    if across:
        is_new_run |= equal_null(across, lag(across).over(window))
    run_id = count_if("_opens").over(_build_window_spec(keys, ["run_start"], "through"))
    return (
        runs.withColumn("_opens", is_new_run)
        .withColumn("_run", run_id)
        .groupBy(*keys, "_run")
        .agg(
            first(value_col).alias(value_col),
            F.sum("run_rows").alias("run_rows"),
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
        )
        .drop("_run")
    )
