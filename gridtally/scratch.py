"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from gridtally.filesystem import ManagedDirectory

BROADCAST_THRESHOLD_SETTING = "spark.gridtally.lookupBytes"
DEFAULT_BROADCAST_THRESHOLD_BYTES = 32 * 2**20

# This process's scratch directories, keyed by shared root directory.
_process_dirs: dict[str, ManagedDirectory] = {}
_scope: ContextVar[ManagedDirectory | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors, valid until `clear_scratch` is called."""
    return f"{_get_process_dir(spark).path}/{label}-{uuid4().hex}"


def clear_scratch() -> None:
    """Delete this process's scratch directories. Call only once no DataFrame depends on them."""
    while _process_dirs:
        _process_dirs.popitem()[1].remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized within the block on exit, e.g. after each micro-batch."""
    scope_dir = ManagedDirectory(spark, _get_process_dir(spark).path, prefix="step-")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def materialize(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike `checkpoint()`, it also
    lets Spark prune columns and choose a join strategy based on the actual size.
    """
    spark = df.sparkSession
    scope = _scope.get()
    path = f"{scope.path}/{uuid4().hex}" if scope else new_scratch_path(spark, "rows")
    df.write.parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum on-disk size, in bytes, of a DataFrame that may be broadcast."""
    return int(
        spark.conf.get(
            BROADCAST_THRESHOLD_SETTING, str(DEFAULT_BROADCAST_THRESHOLD_BYTES)
        )
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the files fit the threshold; otherwise joins shuffle as usual."""
    is_small = estimate_scan_bytes(materialized_df) <= get_broadcast_threshold(
        materialized_df.sparkSession
    )
    return broadcast(materialized_df) if is_small else materialized_df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame expected to be small, and broadcast it if its actual size allows."""
    return broadcast_if_small(materialize(df))


def estimate_scan_bytes(df: DataFrame) -> int:
    """Estimate the on-disk size of all query sources. Unknown sizes yield a very large value."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return Path(_get_local_root().name).as_uri()


def _get_process_dir(spark: SparkSession) -> ManagedDirectory:
    root = get_shared_dir(spark).rstrip("/")
    if root not in _process_dirs:
        _process_dirs.setdefault(
            root, ManagedDirectory(spark, root, prefix="gridtally-")
        )
    return _process_dirs[root]


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="gridtally-")
