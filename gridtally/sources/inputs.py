"""Batch and streaming readers for the input tables, using their declared schemas."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract, xxhash64
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gridtally.filesystem import FileSystemPath
from gridtally.operators.sets import union_all
from gridtally.scratch import estimate_scan_bytes
from gridtally.session import configure, scale_shuffle_partitions
from gridtally.sources.catalog import table_location
from gridtally.sources.schemas import FEEDS, SCHEMAS

# Larger backlogs are split into micro-batches, oldest files first, so a restart redoes only one.
BATCH_BYTES = 256 * 2**30


class Inputs:
    """Input tables stored as `<data_dir>/<table>.parquet`, each a single file or a directory.

    `paths` overrides the location of individual tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        batch_bytes: int = BATCH_BYTES,
        paths: Mapping[str, str] | None = None,
    ):
        self.spark = configure(spark)
        self.data_dir = str(data_dir).rstrip("/")
        self._batch_bytes = batch_bytes
        self._paths = dict(paths or {})

    def path(self, name: str) -> str:
        return self._paths.get(name, f"{self.data_dir}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a full table as a batch DataFrame."""
        df = self._read(name)
        scale_shuffle_partitions(self.spark, estimate_scan_bytes(df))
        return df

    def stream(self, name: str) -> DataFrame:
        """Stream the table's files that the consuming query has not yet processed."""
        scale_shuffle_partitions(
            self.spark, min(estimate_scan_bytes(self._read(name)), self._batch_bytes)
        )
        # By default, Spark skips a new file whose modification time is a week behind the newest.
        options = {"maxBytesPerTrigger": self._batch_bytes, "maxFileAge": "36500d"}
        return self._read_stream(name, self.spark.readStream.options(**options))

    def check_schema(self, name: str) -> None:
        """Raise ValueError if a declared column is missing from the files or has the wrong type."""
        actual_dtypes = self.spark.read.parquet(self.path(name)).dtypes
        missing = [
            " ".join(column)
            for column in self.table(name).dtypes
            if column not in actual_dtypes
        ]
        if missing:
            raise ValueError(f"{name} lacks the declared columns: {', '.join(missing)}")

    def file_versions(
        self, name: str, date_column: str = "reading_date"
    ) -> dict[str, str] | None:
        """Hash the paths, sizes and modification times of a table's files without opening them.

        Returns one digest per date partition, plus one under "" for all other files. Returns None
        for a view, which has no files of its own.
        """
        if not (path := self.path(name)):
            return None
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        partition_date = regexp_extract("path", f"/{date_column}=([^/]+)/", 1)
        digest = F.sum(
            xxhash64("path", "length", "modificationTime").cast("decimal(20)")
        )
        return dict(
            reader.load(path)
            .groupBy(partition_date)
            .agg(digest.cast("string"))
            .collect()
        )

    def feeds(self) -> dict[int, DataFrame]:
        """Return the reading feeds, keyed by feed number."""
        return {feed_number: self.table(name) for feed_number, name in FEEDS.items()}

    def deliveries(self) -> DataFrame:
        """Return the union of all feeds, with the feed number in `feed`."""
        return union_all(
            _with_feed_number(df, feed_number)
            for feed_number, df in self.feeds().items()
        )

    def feed_streams(self, feed_numbers: Iterable[int] = FEEDS) -> dict[str, DataFrame]:
        """Return one stream per feed, keyed by table name, with the feed number in `feed`."""
        return {
            FEEDS[number]: _with_feed_number(self.stream(FEEDS[number]), number)
            for number in feed_numbers
        }

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def _read_stream(self, name: str, reader: DataStreamReader) -> DataFrame:
        path = self.path(name)
        if FileSystemPath(self.spark, path).is_file():
            # The file source rejects a single file path, but accepts a glob that matches it.
            path = re.sub(r"[^/]+$", r"{\g<0>}", path)
        return reader.schema(SCHEMAS[name]).parquet(path)


class CatalogInputs(Inputs):
    """Input tables read from a Spark catalog namespace."""

    def __init__(
        self, spark: SparkSession, namespace: str, batch_bytes: int = BATCH_BYTES
    ):
        super().__init__(
            spark, spark.catalog.getDatabase(namespace).locationUri, batch_bytes
        )
        self._namespace = namespace

    def path(self, name: str) -> str:
        return table_location(self.spark, f"{self._namespace}.{name}")

    def _read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self._namespace}.{name}").to(
            StructType.fromDDL(SCHEMAS[name])
        )

    def _read_stream(self, name: str, reader: DataStreamReader) -> DataFrame:
        return reader.table(f"{self._namespace}.{name}").to(
            StructType.fromDDL(SCHEMAS[name])
        )


def _with_feed_number(df: DataFrame, feed_number: int) -> DataFrame:
    return df.select(lit(feed_number).alias("feed"), "*")
