"""Upsert a stream of corrections into a keyed factor table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridtally.functions.values import all_not_null
from gridtally.operators.upsert import latest_rows
from gridtally.plans.factors import FACTOR_KEY, FACTORS_LAYOUT, get_max_factors
from gridtally.scratch import new_scratch_path
from gridtally.sources.inputs import Inputs
from gridtally.sources.tables import Table
from gridtally.streaming.runner import upsert_streams


def track_factors(updates: DataFrame, table: Table, initial_factors: DataFrame) -> None:
    """Create the table from `initial_factors` if needed, then upsert new updates from the stream.

    Each row stores its `last_update_id`, so an older update that arrives late is ignored.
    """
    if not table.exists():
        null_update_id = lit(None).cast("long")
        table.create(
            get_max_factors(initial_factors).withColumn(
                "last_update_id", null_update_id
            )
        )

    def prepare(df: DataFrame) -> DataFrame:
        return df.filter(all_not_null(*FACTOR_KEY)).withColumnRenamed(
            "update_id", "last_update_id"
        )

    merge = partial(latest_rows, keys=FACTOR_KEY, order_by=["last_update_id"])
    upsert_streams({"voltage_updates": updates}, table, FACTOR_KEY, prepare, merge)


def stream_factor_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the stream of factor corrections into a keyed table, inserting missing dates."""
    inputs = Inputs(spark, data_dir)
    table = Table(spark, out_dir or new_scratch_path(spark, "factors"), FACTORS_LAYOUT)
    track_factors(
        inputs.stream("voltage_updates"), table, inputs.table("meter_voltage")
    )
    return table.read()
