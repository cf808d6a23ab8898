"""The daily factor table, used to scale readings by meter and date."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.values import all_not_null
from gridtally.operators.upsert import latest_rows
from gridtally.scratch import new_scratch_path
from gridtally.sources import catalog
from gridtally.sources.inputs import Inputs
from gridtally.sources.layout import Layout
from gridtally.sources.merges import BeforeWriteHook, report_keys, update_into
from gridtally.sources.schemas import FACTORS_SCHEMA
from gridtally.sources.tables import Table

FACTOR_KEY = ("meter_id", "reading_date")
FACTORS_LAYOUT = Layout("reading_date", ("meter_id",))


def get_max_factors(factors: DataFrame) -> DataFrame:
    """Return the maximum factor (null if there is none) for each non-null meter and date."""
    by_key = factors.filter(all_not_null(*FACTOR_KEY)).groupBy(*FACTOR_KEY)
    return by_key.agg(F.max("voltage_multiplier").alias("voltage_multiplier"))


def set_up_factor_table(
    spark: SparkSession,
    namespace: str,
    location: str | None = None,
    reset: bool = False,
) -> str:
    """Create the namespace and an empty factor table if missing, and return the table name.

    If `reset` is set, drop the namespace and all its tables first.
    """
    if reset:
        catalog.drop_namespace(spark, namespace)
    catalog.create_namespace(spark, namespace, location)
    name = f"{namespace}.meter_voltage"
    catalog.create_table(spark, name, FACTORS_SCHEMA, partition_by=["reading_date"])
    return name


def merge_factor_updates(
    table: Table, updates: DataFrame, before_write: BeforeWriteHook | None = None
) -> None:
    """Apply each key's latest update to the matching rows, without inserting or deleting any."""
    report_keys(table, updates.distinct(), FACTOR_KEY, "updates")
    latest_df = latest_rows(
        updates.filter(all_not_null(*FACTOR_KEY)), FACTOR_KEY, ["update_id"]
    )
    update_into(table, latest_df.drop("update_id"), FACTOR_KEY, before_write)


def factor_table_first_load(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None = None,
    reset: bool = False,
    attempts: int = 2,
) -> DataFrame:
    """Create a typed, date-partitioned factor table in the catalog and load it if it is empty.

    The load is idempotent: once the table is populated, further `attempts` add no rows.
    """
    factors = Inputs(spark, data_dir).table("meter_voltage")
    location = None if namespace else new_scratch_path(spark, "namespace")
    name = set_up_factor_table(
        spark, namespace or f"factors_{uuid4().hex}", location, reset
    )
    for _ in range(attempts):
        catalog.load_if_empty(factors, name)
    return spark.table(name)


def factor_merge_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Merge corrections into the factor table, rewriting only date partitions with matching rows.

    If `namespace` is given, update the catalog table created there by `factor_table_first_load`.
    """
    inputs = Inputs(spark, data_dir)
    if namespace:
        table = catalog.CatalogTable(
            spark, f"{namespace}.meter_voltage", FACTORS_LAYOUT
        )
    else:
        table = Table(
            spark, out_dir or new_scratch_path(spark, "factors"), FACTORS_LAYOUT
        )
    if not table.exists():
        table.create(inputs.table("meter_voltage"))
    merge_factor_updates(table, inputs.table("voltage_updates"))
    return table.read()
