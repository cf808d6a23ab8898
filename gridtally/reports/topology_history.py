"""Topology change history derived from consecutive full snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from gridtally.operators.chains import find_terminal_nodes
from gridtally.functions.values import is_distinct_from
from gridtally.operators.changes import change_type
from gridtally.operators.intervals import shortest_enclosing
from gridtally.operators.joins import lookup_join
from gridtally.plans.topology import (
    END,
    INTERVAL_KEY,
    START,
    TopologySnapshots,
    deduplicate_intervals,
)
from gridtally.scratch import materialize
from gridtally.sources.inputs import Inputs

_ATTRIBUTES = ("region", "update_timestamp")


def diff_snapshots(snapshots: TopologySnapshots) -> DataFrame:
    """Return the intervals inserted, updated or deleted in each snapshot, using a single scan."""
    snapshot_idx = col("copy")
    state = struct(*_ATTRIBUTES)
    window = Window.partitionBy(*INTERVAL_KEY).orderBy(snapshot_idx)
    prev_state = when(
        lag(snapshot_idx).over(window) == snapshot_idx - 1, lag(state).over(window)
    )
    in_next_snapshot = lead(snapshot_idx).over(window).eqNullSafe(snapshot_idx + 1)
    intervals = deduplicate_intervals(snapshots.stacked(), "copy").withColumns(
        {"old": prev_state, "stays": in_next_snapshot}
    )

    upsert_event = struct(snapshot_idx, "old", state.alias("new"))
    delete_event = struct(
        (snapshot_idx + 1).alias("copy"), state.alias("old"), lit(None).alias("new")
    )
    changes = (
        intervals.select(
            *INTERVAL_KEY,
            inline(array(upsert_event, when(~col("stays"), delete_event))),
        )
        .filter(
            snapshot_idx.between(1, snapshots.last_copy)
            & is_distinct_from("old", "new")
        )
        .withColumn("change_type", change_type())
    )
    diff_columns = [
        col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in _ATTRIBUTES
    ]
    snapshot_no = snapshots.number_of(snapshot_idx).alias("snapshot_no")
    return changes.select(snapshot_no, *INTERVAL_KEY, "change_type", *diff_columns)


def build_version_history(snapshots: TopologySnapshots) -> DataFrame:
    """Build an SCD Type 2 history: one row per interval and snapshot range where it is unchanged.

    To reconstruct snapshot n, select rows with `from_snapshot <= n` and `to_snapshot` null or > n.
    """
    versions = _find_snapshot_ranges(
        deduplicate_intervals(snapshots.stacked(), "copy"),
        [*INTERVAL_KEY, *_ATTRIBUTES],
    )
    return versions.select(
        *INTERVAL_KEY,
        *_ATTRIBUTES,
        snapshots.number_of("first_copy").alias("from_snapshot"),
        snapshots.number_of("end_copy").alias("to_snapshot"),
    )


def trace_lineage(snapshots: TopologySnapshots) -> DataFrame:
    """Trace each current interval to its origin, counting the lineage steps in `reshapings`.

    The parent of an inserted interval is the shortest enclosing interval deleted in the same
    snapshot, if there is one.
    """
    valid_intervals = snapshots.stacked().filter(
        isnotnull("meter_id") & (col(START) < col(END))
    )
    snapshot_ranges = materialize(
        _find_snapshot_ranges(
            valid_intervals.select("copy", *INTERVAL_KEY).distinct(), INTERVAL_KEY
        )
    )
    is_current = col("end_copy") > snapshots.last_copy

    def build_node(start: str, end: str, first_snapshot: str) -> Column:
        fields = {START: start, END: end, "first_copy": first_snapshot}
        return struct(
            "meter_id", *[col(column).alias(name) for name, column in fields.items()]
        )

    inserted = snapshot_ranges.filter(col("first_copy") > 0).withColumnRenamed(
        "first_copy", "step"
    )
    deleted = snapshot_ranges.filter(~is_current).withColumnRenamed("end_copy", "step")
    outer_aliases = {START: "outer_start", END: "outer_end"}
    edges = (
        shortest_enclosing(inserted, deleted, ["meter_id", "step"], START, END)
        .join(
            deleted.withColumnsRenamed(outer_aliases),
            ["meter_id", "step", *outer_aliases.values()],
        )
        .select(
            build_node(START, END, "step").alias("node"),
            build_node("outer_start", "outer_end", "first_copy").alias("next_node"),
        )
    )
    current = snapshot_ranges.filter(is_current).withColumn(
        "node", build_node(START, END, "first_copy")
    )
    origin = coalesce("end_node", "node")
    return lookup_join(
        current, find_terminal_nodes(edges, snapshots.last_copy), ["node"]
    ).select(
        *INTERVAL_KEY,
        snapshots.number_of(origin["first_copy"]).alias("origin_snapshot"),
        origin[START].alias("origin_start"),
        origin[END].alias("origin_end"),
        coalesce("steps", lit(0)).alias("reshapings"),
    )


def _find_snapshot_ranges(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ranges [`first_copy`, `end_copy`) of consecutive snapshots containing each key.

    A key has at most one row per snapshot, which bounds the window size.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy("copy"))
    return (
        df.withColumn("spell", col("copy") - rank)
        .groupBy(*keys, "spell")
        .agg(F.min("copy").alias("first_copy"), (F.max("copy") + 1).alias("end_copy"))
        .drop("spell")
    )


def topology_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the intervals inserted, updated and deleted between consecutive snapshots."""
    return diff_snapshots(TopologySnapshots.read(Inputs(spark, data_dir)))


def topology_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a version history from which any snapshot can be reconstructed."""
    return build_version_history(TopologySnapshots.read(Inputs(spark, data_dir)))


def interval_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each current interval through the snapshots to the original it was split from."""
    return trace_lineage(TopologySnapshots.read(Inputs(spark, data_dir)))
