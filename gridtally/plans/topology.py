"""Load and sync the topology tables, which map each meter to a region per time interval."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, lit

from gridtally.functions.time import utc_date
from gridtally.functions.values import ColumnOrName, all_not_null, as_column
from gridtally.operators.upsert import latest_rows
from gridtally.scratch import new_scratch_path
from gridtally.session import run_concurrently
from gridtally.sources.inputs import Inputs
from gridtally.sources.layout import Layout
from gridtally.sources.merges import report_keys, sync_into
from gridtally.sources.tables import Table

START = "starting_timestamp"
END = "ending_timestamp"
INTERVAL_KEY = ("meter_id", START, END)

TOPOLOGY_LAYOUT = Layout(cluster_by=("meter_id",))
INTERVALS_LAYOUT = Layout(
    cluster_by=("meter_id", ("starting_date", "ending_date")), in_parts=True
)


def with_bound_dates(intervals: DataFrame) -> DataFrame:
    """Add the UTC start and end dates of each interval."""
    return intervals.withColumns(
        {"starting_date": utc_date(START), "ending_date": utc_date(END)}
    )


def deduplicate_intervals(topology: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the latest row per non-null interval key, breaking ties by the greatest region."""
    valid = topology.filter(all_not_null(*INTERVAL_KEY))
    return latest_rows(
        valid, [*extra_keys, *INTERVAL_KEY], ["update_timestamp", "region"]
    )


def get_registered_meters(topology: DataFrame) -> DataFrame:
    """Return the distinct meter IDs in the topology, regardless of their intervals."""
    return topology.select("meter_id").dropna().distinct()


@dataclass(frozen=True)
class TopologySnapshots:
    """Historical full snapshots of the topology plus the current one, which is numbered next."""

    snapshots: DataFrame
    present: DataFrame
    numbers: list[int]

    @classmethod
    def of(cls, snapshots: DataFrame, present: DataFrame) -> Self:
        """Build an instance, collecting only the snapshot numbers to the driver."""
        historical = sorted(
            n for (n,) in snapshots.select("snapshot_no").distinct().collect()
        )
        return cls(snapshots, present, [*historical, max(historical, default=0) + 1])

    @classmethod
    def read(cls, inputs: Inputs) -> Self:
        return cls.of(
            inputs.table("topology_snapshots"), inputs.table("meter_topology")
        )

    def by_number(self) -> dict[int, DataFrame]:
        """Return one DataFrame per snapshot, keyed by snapshot number."""
        *historical, latest = self.numbers
        number = col("snapshot_no")
        snapshots = {
            n: self.snapshots.filter(number == n).drop("snapshot_no")
            for n in historical
        }
        return {**snapshots, latest: self.present}

    def stacked(self) -> DataFrame:
        """Union all snapshots, with a zero-based `copy` index as their numbers may have gaps."""
        position = (array_position(lit(self.numbers), col("snapshot_no")) - 1).cast(
            "int"
        )
        historical = self.snapshots.withColumn("copy", position).drop("snapshot_no")
        return historical.unionByName(
            self.present.withColumn("copy", lit(self.last_copy))
        )

    @property
    def last_copy(self) -> int:
        return len(self.numbers) - 1

    def number_of(self, snapshot_index: ColumnOrName) -> Column:
        """Return the snapshot number for a `copy` index, or null if it is out of range."""
        return get(lit(self.numbers), as_column(snapshot_index))


def load_topology(topology: DataFrame, path: str, create_only: bool = False) -> Table:
    """Write all rows with their start and end dates.

    An existing table is overwritten, or causes an error if `create_only` is set.
    """
    table = Table(topology.sparkSession, path, TOPOLOGY_LAYOUT)
    write = table.create if create_only else table.overwrite
    write(with_bound_dates(topology))
    return table


def apply_snapshots(table: Table, snapshots: Mapping[int, DataFrame]) -> None:
    """Apply numbered full snapshots in order, resuming from the first one not fully applied.

    `changed_in` holds the number of the snapshot that last inserted or updated a row.
    """
    table.recover()
    applied = table.progress("topology")
    pending = [
        number for number in sorted(snapshots) if applied is None or number > applied
    ]
    tasks = [
        partial(report_keys, table, snapshots[n], INTERVAL_KEY, f"copy={n}")
        for n in pending
    ]
    run_concurrently(table.spark, *tasks)
    for number in pending:
        sync_into(
            table,
            with_bound_dates(deduplicate_intervals(snapshots[number])),
            INTERVAL_KEY,
            stamp={"changed_in": lit(number)},
            progress={"topology": number},
        )


def topology_table_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    create_only: bool = False,
) -> DataFrame:
    """Write the region intervals with their start and end dates, clustered by meter."""
    topology = Inputs(spark, data_dir).table("meter_topology")
    return load_topology(
        topology, out_dir or new_scratch_path(spark, "topology"), create_only
    ).read()


def topology_snapshot_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync a keyed interval table with each full topology snapshot in order."""
    table = Table(
        spark, out_dir or new_scratch_path(spark, "intervals"), INTERVALS_LAYOUT
    )
    apply_snapshots(table, TopologySnapshots.read(Inputs(spark, data_dir)).by_number())
    return table.read()
