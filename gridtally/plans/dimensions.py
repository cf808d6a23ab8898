"""Maintain the factor and topology dimension tables in the catalog."""

from collections.abc import Callable
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridtally.functions.time import is_in_dates, utc_date
from gridtally.plans.cuts import cut_stored_topology
from gridtally.plans.factors import FACTORS_LAYOUT, merge_factor_updates
from gridtally.plans.topology import TOPOLOGY_LAYOUT
from gridtally.scratch import new_scratch_path, scratch_scope
from gridtally.session import run_concurrently
from gridtally.sources import catalog
from gridtally.sources.inputs import Inputs
from gridtally.sources.layout import Layout
from gridtally.sources.schemas import SCHEMAS


def maintain_dimensions(
    inputs: Inputs, namespace: str, cuts: DataFrame | None = None
) -> None:
    """Run the initial load for each missing or empty table; otherwise, apply its pending changes.

    `meter_voltage` is updated from `voltage_updates`, and `meter_topology` from the unprocessed
    requests in `cuts` (default: `topology_cuts`). An interrupted run is safe to retry.
    """
    spark = inputs.spark

    def sync_table(
        name: str, layout: Layout, update_fn: Callable, changes: DataFrame
    ) -> None:
        catalog.create_table(
            spark, f"{namespace}.{name}", SCHEMAS[name], layout.partition_by
        )
        table = catalog.CatalogTable(spark, f"{namespace}.{name}", layout)
        table.recover()
        if table.read().isEmpty():
            table.rewrite(inputs.table(name))
        else:
            update_fn(table, changes)

    updates = inputs.table("voltage_updates")
    cuts = inputs.table("topology_cuts") if cuts is None else cuts
    catalog.create_namespace(spark, namespace)
    with scratch_scope(spark):
        run_concurrently(
            spark,
            lambda: sync_table(
                "meter_voltage", FACTORS_LAYOUT, merge_factor_updates, updates
            ),
            lambda: sync_table(
                "meter_topology", TOPOLOGY_LAYOUT, cut_stored_topology, cuts
            ),
        )


def union_dimensions(spark: SparkSession, namespace: str) -> DataFrame:
    """Read both tables from the catalog and union them, filling missing columns with null."""
    factors = spark.table(f"{namespace}.meter_voltage").select(
        lit("factors").alias("table_name"),
        "meter_id",
        "reading_date",
        "voltage_multiplier",
    )
    topology = spark.table(f"{namespace}.meter_topology").select(
        lit("topology").alias("table_name"), "*"
    )
    return factors.unionByName(topology, allowMissingColumns=True)


def catalog_dimension_upkeep(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None = None,
    first_cuts_on: date = date(2024, 3, 8),
) -> DataFrame:
    """Load both catalog tables, apply one day's cut requests, then apply and replay all cuts."""
    inputs = Inputs(spark, data_dir)
    if not namespace:
        namespace = f"dimensions_{uuid4().hex}"
        catalog.create_namespace(spark, namespace, new_scratch_path(spark, "namespace"))
    cuts = inputs.table("topology_cuts")
    first_cuts = cuts.filter(is_in_dates(utc_date("requested_at"), [first_cuts_on]))
    for batch_df in (first_cuts, first_cuts, cuts, cuts):
        maintain_dimensions(inputs, namespace, batch_df)
    return union_dimensions(spark, namespace)
