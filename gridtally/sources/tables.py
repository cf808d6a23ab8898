"""Plain Parquet tables that can be overwritten in full, by date or by part without data loss.

    <path>/data/          table data, readable by any Parquet reader
    <path>/staging/<id>/  staged rows waiting to be written to `data`
    <path>/state.*.json   the schema, per-source progress, and any pending rewrite

A table supports one writer at a time. Readers are not isolated from a write in progress.
"""

from collections.abc import Callable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gridtally.filesystem import FileSystemPath, JsonCheckpoint, ManagedDirectory
from gridtally.functions.time import is_in_dates
from gridtally.scratch import materialize, estimate_scan_bytes, scratch_scope
from gridtally.session import TASK_BYTES, configure, scale_shuffle_partitions
from gridtally.sources.layout import (
    PART,
    Dates,
    Layout,
    Parts,
    Preview,
    arrange,
    arrange_by_preview,
    get_file_codec,
    needs_size_measurement,
    one_file_per_date,
    one_file_per_part,
)

# Spark's partition name for rows with a null date.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Staging directories that this process created and may therefore remove, keyed by name.
_staging_dirs: dict[str, ManagedDirectory] = {}


class TableExistsError(Exception):
    """Raised when the path holds a table or unmanaged files that must not be overwritten."""


class Patch(NamedTuple):
    """The full replacement rows for a set of parts, with each row's part number in `PART`."""

    rows: DataFrame
    parts: Parts


class Table:
    """A Parquet table with a given layout, created on first write."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout = Layout()):
        self.spark = configure(spark)
        self.path = str(path).rstrip("/")
        self.data_path = f"{self.path}/data"
        self.layout = layout
        self.codec = get_file_codec(spark, layout)
        self._staging_path = f"{self.path}/staging"
        self._state = JsonCheckpoint(spark, f"{self.path}/state")
        # An existing table keeps the partition depth it was created with.
        self.in_parts = self._state.read({"in_parts": layout.in_parts}).get(
            "in_parts", False
        )

    @property
    def partition_by(self) -> list[str]:
        return self.layout.partition_by + [PART] * self.in_parts

    def exists(self) -> bool:
        """Return whether a write has created the table."""
        return "schema" in self._state.read({})

    def progress(self, source: str) -> int | None:
        """Return the last recorded position for a source."""
        return self._state.read({}).get("progress", {}).get(source)

    def record_progress(self, progress: Mapping[str, int] | None) -> None:
        """Record source positions that have already been applied to the table."""
        if progress:
            state = self.recover()
            self._state.write(
                {**state, "progress": {**state.get("progress", {}), **progress}}
            )

    def dates(self) -> set[date | None]:
        """List the date partitions. A table without a date column has the single date None."""
        if not self.layout.date_column:
            return (
                {None} if FileSystemPath(self.spark, self.data_path).exists() else set()
            )
        prefix = f"{self.layout.date_column}="
        names = FileSystemPath(self.spark, self.data_path).listing()
        if not all(name.startswith(prefix) for name in names):
            raise ValueError(
                f"{self.data_path} is not partitioned by {self.layout.date_column}"
            )
        return {_parse_date(name.removeprefix(prefix)) for name in names}

    def parts(self, dates: Dates | None = None) -> set[tuple[date | None, int]]:
        """List the existing parts as (date, part number), optionally limited to `dates`."""
        dates = self.dates() if dates is None else self.dates() & {*dates}
        if not self.in_parts:
            return {(day, 0) for day in dates}
        return {
            (day, int(name.removeprefix(f"{PART}=")))
            for day in dates
            for name in self._date_folder(day).listing()
        }

    def file_sizes(self, day: date | None) -> dict[str, int]:
        """Return the size of each data file in a date partition, keyed by path."""
        return {
            f"{part_path}/{name}": size
            for part_path in (self._part_path(*part) for part in self.parts([day]))
            for name, size in FileSystemPath(self.spark, part_path).listing().items()
        }

    def smallest_part(self, day: date | None) -> int:
        """Return the number of the smallest part in a date partition."""
        paths = {
            number: self._part_path(day, number) for _, number in self.parts([day])
        }
        return min(
            paths,
            key=lambda number: FileSystemPath(self.spark, paths[number]).size(),
            default=0,
        )

    def largest_date_bytes(self, dates: Dates) -> int:
        return max((self._date_folder(day).size() for day in dates), default=0)

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the table, or only the given dates without listing files in other partitions."""
        state = self._state.read({})
        if "schema" not in state:
            raise FileNotFoundError(f"There is no table at {self.path}")
        schema = StructType.fromJson(state["schema"])
        if "staged" in state:
            return self._read_unfinished(schema, state["staged"], dates)
        if dates is not None:
            return self._scan(
                schema, [self._date_path(day) for day in self.dates() & {*dates}]
            )
        return self._scan(
            schema,
            [self.data_path] * FileSystemPath(self.spark, self.data_path).exists(),
        )

    def read_parts(self, parts: Parts) -> DataFrame:
        """Read the given parts, with part numbers in `PART`, as input for a `Patch`."""
        schema = StructType.fromJson(self.recover()["schema"])
        existing_parts = self.parts({day for day, _ in parts}) & {*parts}
        paths = [self._part_path(*part) for part in existing_parts]
        if self.in_parts:
            return self._scan(_with_part_field(schema), paths)
        return self._scan(schema, paths).withColumn(PART, lit(0))

    def create(self, df: DataFrame) -> None:
        """Create the table, raising if it already exists."""
        if self.exists():
            raise TableExistsError(f"There already is a table at {self.path}")
        self.overwrite(df)

    def append(self, df: DataFrame) -> None:
        """Append rows without repartitioning or sorting, matching columns by name."""
        state = self.recover()
        df = _conform_to_schema(df, state)
        # Record the schema first, so rows appended just before a crash are still visible.
        self._record_schema(state, df)
        self._writer(df.withColumn(PART, lit(0))).mode("append").parquet(self.data_path)

    def append_parts(self, df: DataFrame, dates: Dates) -> None:
        """Append rows for the given dates, clustered into new files and parts."""
        state = self.recover()
        df = _conform_to_schema(df, state)
        first_part = max((number + 1 for _, number in self.parts(dates)), default=0)
        with scratch_scope(self.spark):
            arranged_df = arrange(
                materialize(df, self.codec), self.layout, first_part=first_part
            )
            self._record_schema(state, df)
            self._writer(arranged_df).mode("append").parquet(self.data_path)

    def overwrite(
        self,
        df: DataFrame,
        dates: Dates | None = None,
        max_date_bytes: int | None = None,
        stored: bool = False,
        preview: Callable[[], Preview] | None = None,
    ) -> None:
        """Overwrite the table, or the given dates, with rows not derived from this table.

        All rows must fall on `dates`. Existing data is kept until the new rows are computed; rerun
        an interrupted write. `max_date_bytes` is a rough upper bound on the size of any date, and
        defaults to the query's total scan size. If `stored` is set, e.g. after `materialize`, `df`
        is measured in place. Otherwise it is materialized for measuring, unless both `dates` and
        `preview` are given.
        """
        if dates is None and self.exists():
            # Spark would delete the whole table before computing the new rows.
            self.rewrite(df)
            return
        state = self.recover()
        file_bytes = self.layout.file_bytes
        df = _conform_to_schema(df, state)
        max_date_bytes = (
            estimate_scan_bytes(df) if max_date_bytes is None else max_date_bytes
        )
        with scratch_scope(self.spark):
            if not file_bytes:
                arranged_df = df.withColumn(PART, lit(0))
            elif not needs_size_measurement(df, self.layout, dates, max_date_bytes):
                arranged_df = one_file_per_date(
                    df, self.layout, dates or (), max_date_bytes
                )
            elif preview and dates:
                arranged_df = arrange_by_preview(df, self.layout, dates, preview())
            else:
                # Sizing and clustering many files takes several passes over the data.
                arranged_df = arrange(
                    df if stored else materialize(df, self.codec), self.layout
                )
            self._replace(arranged_df, None if dates is None else self.parts(dates))
        self._record_schema(state, df)

    def rewrite(
        self,
        df: DataFrame | None,
        dates: Dates | None = None,
        progress: Mapping[str, int] | None = None,
        patch: Patch | None = None,
    ) -> None:
        """Like `overwrite`, but `df` may be derived from the table itself.

        A `patch` replaces parts of other dates in the same commit, in which case `df` may be None.
        All data is staged, committed to the table state with `progress`, and then written to the
        data directory. A failure before the commit leaves the table unchanged. After the commit,
        `read` returns the new rows and the next write completes the rewrite.
        """
        state = self.recover()
        dates = [] if df is None else dates
        schema = state.get("schema")
        staging_dir = ManagedDirectory(self.spark, self._staging_path)
        try:
            if df is not None:
                df = df if dates is None else _conform_to_schema(df, state)
                df.write.parquet(f"{staging_dir.path}/rows", compression=self.codec)
                schema = df.schema.toNullable().jsonValue()
            if patch:
                patch.rows.write.parquet(
                    f"{staging_dir.path}/patch", compression=self.codec
                )
        except BaseException:
            staging_dir.remove()
            raise
        _staging_dirs[staging_dir.name] = staging_dir
        staged = {
            "folder": staging_dir.name,
            "dates": None if dates is None else sorted(map(_format_date, dates)),
            "parts": (
                [(_format_date(day), number) for day, number in patch.parts]
                if patch
                else []
            ),
        }
        progress = {**state.get("progress", {}), **(progress or {})}
        self._state.write(
            {**state, "schema": schema, "progress": progress, "staged": staged}
        )
        self.recover()

    def recover(self) -> dict:
        """Prepare for a write by completing any pending rewrite, and return the table state."""
        state = self._state.read()
        if state is None:
            if FileSystemPath(self.spark, self.data_path).exists():
                raise TableExistsError(
                    f"{self.data_path} exists and was not written as a table"
                )
            state = {"in_parts": self.in_parts}
            self._state.write(state)
        elif staged := state.pop("staged", None):
            df, patch = self._scan_staging(StructType.fromJson(state["schema"]), staged)
            with scratch_scope(self.spark):
                patch_df = one_file_per_part(patch.rows, self.layout, patch.parts)
                self._replace(
                    arrange(df, self.layout, patch_df), self._replaced(staged)
                )
            self._state.write(state)
            if staging_dir := _staging_dirs.pop(staged["folder"], None):
                staging_dir.remove()
        return state

    def _replace(self, arranged_df: DataFrame, parts: Parts | None) -> None:
        writer = self._writer(arranged_df).mode("overwrite")
        if parts is None:
            writer.option("partitionOverwriteMode", "static").parquet(self.data_path)
            return
        part_dirs = [
            FileSystemPath(self.spark, self._part_path(*part)) for part in parts
        ]
        old_files = {part_dir.path: part_dir.any_data_file() for part_dir in part_dirs}
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.data_path)
        # Dynamic overwrite skips partitions with no new rows, so clear those explicitly.
        for path, old_file in old_files.items():
            if old_file and FileSystemPath(self.spark, old_file).exists():
                empty_writer = create_empty_df(
                    self.spark, arranged_df.schema
                ).write.partitionBy(PART)
                empty_writer.mode("overwrite").option(
                    "partitionOverwriteMode", "static"
                ).parquet(path)

    def _writer(self, arranged_df: DataFrame) -> DataFrameWriter:
        df = arranged_df if self.in_parts else arranged_df.drop(PART)
        # Task-sized row groups let several tasks read a full-size file in parallel.
        writer = df.write.option("parquet.block.size", TASK_BYTES)
        return writer.option("compression", self.codec).partitionBy(*self.partition_by)

    def _record_schema(self, state: dict, df: DataFrame) -> None:
        schema = df.schema.toNullable().jsonValue()
        if state.get("schema") != schema:
            self._state.write({**state, "schema": schema})

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.data_path)
        df = reader.parquet(*sorted(paths)).select(*schema.names)
        scale_shuffle_partitions(self.spark, estimate_scan_bytes(df))
        return df

    def _read_unfinished(
        self, schema: StructType, staged: dict, dates: Dates | None
    ) -> DataFrame:
        """Read the table after an interrupted rewrite, taking all replaced parts from staging."""
        df, patch = self._scan_staging(schema, staged)
        df = df.unionByName(patch.rows.drop(PART))
        if dates is not None:
            df = df.filter(is_in_dates(self.layout.date, dates))
        if staged["dates"] is None:
            return df
        unchanged_parts = self.parts(dates) - self._replaced(staged)
        return df.unionByName(
            self._scan(schema, [self._part_path(*part) for part in unchanged_parts])
        )

    def _scan_staging(
        self, schema: StructType, staged: dict
    ) -> tuple[DataFrame, Patch]:
        def read_staged(
            name: str, read_schema: StructType, was_written: bool
        ) -> DataFrame:
            path = f"{self._staging_path}/{staged['folder']}/{name}"
            reader = self.spark.read.schema(read_schema)
            return (
                reader.parquet(path)
                if was_written
                else create_empty_df(self.spark, read_schema)
            )

        parts = _parse_staged_parts(staged)
        patch = Patch(
            read_staged("patch", _with_part_field(schema), bool(parts)), parts
        )
        return read_staged("rows", schema, staged["dates"] != []), patch

    def _replaced(self, staged: dict) -> set[tuple[date | None, int]] | None:
        if staged["dates"] is None or not self.partition_by:
            return None
        return self.parts(
            [_parse_date(day) for day in staged["dates"]]
        ) | _parse_staged_parts(staged)

    def _date_folder(self, day: date | None) -> FileSystemPath:
        return FileSystemPath(self.spark, self._date_path(day))

    def _date_path(self, day: date | None) -> str:
        column = self.layout.date_column
        return (
            f"{self.data_path}/{column}={_format_date(day)}"
            if column
            else self.data_path
        )

    def _part_path(self, day: date | None, number: int) -> str:
        return self._date_path(day) + f"/{PART}={number}" * self.in_parts


def collect_distinct_dates(df: DataFrame, column: str) -> set[date | None]:
    """Collect the distinct dates in `column`. The date range, not row count, bounds the result."""
    return {day for (day,) in df.select(column).distinct().collect()}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).filter("false")


def _conform_to_schema(df: DataFrame, state: dict) -> DataFrame:
    """Reorder columns to match the table schema, raising if names or types differ."""
    if "schema" not in state:
        return df
    schema = StructType.fromJson(state["schema"])
    expected_dtypes = {field.name: field.dataType.simpleString() for field in schema}
    if dict(df.dtypes) != expected_dtypes:
        raise ValueError(
            f"The table has the columns {expected_dtypes}, not {dict(df.dtypes)}"
        )
    return df.select(*expected_dtypes)


def _with_part_field(schema: StructType) -> StructType:
    return StructType(list(schema)).add(PART, "integer")


def _parse_staged_parts(staged: dict) -> set[tuple[date | None, int]]:
    return {(_parse_date(day), number) for day, number in staged["parts"]}


def _format_date(day: date | None) -> str:
    return day.isoformat() if day else _NULL_PARTITION


def _parse_date(text: str) -> date | None:
    return None if text == _NULL_PARTITION else date.fromisoformat(text)
