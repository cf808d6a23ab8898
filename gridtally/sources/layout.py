"""Physical file layout: date partitioning, target file sizes and Z-order clustering."""

import math
import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    shiftleft,
    shiftright,
    unix_date,
    xxhash64,
)

from gridtally.functions.draws import hash_fraction
from gridtally.functions.time import date_literal
from gridtally.operators.parcels import sorted_groups
from gridtally.operators.skew import find_slice_boundaries
from gridtally.scratch import estimate_scan_bytes
from gridtally.session import writes_without_sorting

Dates = Collection[date | None]
# (date, part number) pairs. The part number is always 0 unless the table is `in_parts`.
Parts = Collection[tuple[date | None, int]]

FILE_BYTES = 128 * 2**20
# Column holding a file's number within its date partition.
PART = "part"

SORT_SETTING = "spark.gridtally.sortBytes"
DEFAULT_SORT_BYTES = 4 * 2**20

# Up to this multiple of the per-task sort limit, counting rows by date is not worth an extra pass.
_MAX_UNCOUNTED_SORTS = 4
# Small date partitions are distributed across at least this many tasks.
_MIN_TASKS = 16


@dataclass(frozen=True)
class Layout:
    """Physical layout of a table.

    `date_column` is the partition column. `cluster_by` lists the clustering axes used for data
    skipping, all weighted equally. An axis is a column, or a tuple of columns that increase
    together, such as an hour and its timestamps.

    With `file_bytes=None`, rows are written as is, without a shuffle.

    `in_parts` puts each file in its own `part=<number>` subpartition, so Spark can overwrite one
    file without rewriting the rest of the date partition.

    `generated` lists columns that always equal a SQL expression over the row's other columns and
    are not clustering columns. They are dropped before a large shuffle and recomputed afterwards.
    """

    date_column: str | None = None
    cluster_by: Sequence[str | tuple[str, ...]] = ()
    file_bytes: int | None = FILE_BYTES
    in_parts: bool = False
    generated: Sequence[tuple[str, str]] = ()

    @property
    def date(self) -> Column:
        """The partition date column, or a null date if the table has none."""
        return col(self.date_column) if self.date_column else date_literal(None)

    @property
    def partition_by(self) -> list[str]:
        return [self.date_column] if self.date_column else []

    @property
    def axes(self) -> list[tuple[str, ...]]:
        return [(axis,) if isinstance(axis, str) else axis for axis in self.cluster_by]

    @property
    def cluster_columns(self) -> list[str]:
        return [name for axis in self.axes for name in axis]

    @property
    def generated_columns(self) -> dict[str, Column]:
        return {name: expr(expression) for name, expression in self.generated}


class Preview(NamedTuple):
    """A materialized uniform sample and the estimated on-disk size of the full dataset."""

    sample: DataFrame
    total_bytes: int


def get_file_codec(spark: SparkSession, layout: Layout) -> str:
    """Return the user's compression codec, or else zstd for large files and snappy for others."""
    default = "zstd" if (layout.file_bytes or 0) > DEFAULT_SORT_BYTES else "snappy"
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or default


def needs_size_measurement(
    rows: DataFrame, layout: Layout, dates: Dates | None, partition_bytes: int
) -> bool:
    """Return whether date partitions of this size need `arrange` instead of `one_file_per_date`."""
    is_large = _needs_packed_shuffle(
        rows.sparkSession, partition_bytes // _MAX_UNCOUNTED_SORTS
    )
    return partition_bytes > layout.file_bytes or (is_large and dates is None)


def one_file_per_date(
    rows: DataFrame, layout: Layout, dates: Dates = (), partition_bytes: int = 0
) -> DataFrame:
    """Repartition rows known to fit one file per date, each up to about `partition_bytes`."""
    if dates and _needs_packed_shuffle(rows.sparkSession, partition_bytes):
        return _shuffle_packed(
            rows.withColumn(PART, lit(0)), layout, [(day, 0) for day in dates]
        )
    return _sort_within_files(_repartition_by_date(rows, layout, len(dates)), layout)


def one_file_per_part(stored: DataFrame, layout: Layout, parts: Parts) -> DataFrame:
    """Repartition materialized rows by date and their existing `PART`, as input to `arrange`."""
    part_bytes = min(estimate_scan_bytes(stored), layout.file_bytes or 0)
    if parts and _needs_packed_shuffle(stored.sparkSession, part_bytes):
        return _shuffle_packed(stored, layout, parts)
    repartitioned = stored.repartition(max(len(parts), 1), *layout.partition_by, PART)
    return _sort_within_files(repartitioned, layout)


def arrange(
    stored: DataFrame,
    layout: Layout,
    prepartitioned: DataFrame | None = None,
    first_part: int = 0,
) -> DataFrame:
    """Repartition a Parquet scan into files, using its measured size to estimate rows per file.

    A clustered date partition gets a power-of-two number of files, each covering an equal range of
    the Z-order curve. Each range is a box, so every file has tight min/max bounds on every axis;
    other split points would span discontinuities in the curve. `PART` numbers each date's files
    starting at `first_part`. Any `prepartitioned` rows are unioned into the result.
    """
    has_target_size = layout.file_bytes is not None
    rows = (
        _repartition_by_file(stored, layout)
        if has_target_size
        else stored.withColumn(PART, lit(0))
    )
    if first_part:
        rows = rows.withColumn(PART, col(PART) + first_part)
    if prepartitioned is not None:
        rows = rows.unionByName(prepartitioned, allowMissingColumns=True)
    if has_target_size and not writes_without_sorting(stored.sparkSession):
        return _sort_within_files(rows, layout)
    return rows


def arrange_by_preview(
    rows: DataFrame, layout: Layout, dates: Dates, preview: Preview
) -> DataFrame:
    """Like `arrange`, in one pass over any rows in `dates`. The sample only sets file splits."""
    sample_counts = dict(preview.sample.groupBy(layout.date).count().collect())
    row_hash = xxhash64(*(layout.cluster_columns or rows.columns))
    rows, sample = (df.withColumn("_origin", row_hash) for df in (rows, preview.sample))
    return _split_into_files(
        rows,
        sample,
        layout,
        dict.fromkeys(dates, 1) | sample_counts,
        preview.total_bytes,
    )


def _needs_packed_shuffle(spark: SparkSession, file_bytes: int) -> bool:
    """Return whether a file of this size has too many rows to shuffle and sort individually."""
    limit = int(spark.conf.get(SORT_SETTING, str(DEFAULT_SORT_BYTES)))
    return file_bytes > limit and writes_without_sorting(spark)


def _shuffle_packed(rows: DataFrame, layout: Layout, parts: Parts) -> DataFrame:
    """Shuffle each part to a task that emits its rows in sort order without buffering them all."""
    date_ordinal = coalesce(
        unix_date(layout.date) + date(1970, 1, 1).toordinal(), lit(0)
    )
    file_id = shiftleft(date_ordinal.cast("long"), 32) + col(PART)
    file_ids = sorted(
        ((day.toordinal() if day else 0) << 32) + part_no for day, part_no in parts
    )
    generated = layout.generated_columns
    sorted_rows = sorted_groups(
        rows.drop(*generated), file_id, file_ids, layout.cluster_columns
    )
    return sorted_rows.withColumns(generated).select(*rows.columns)


def _repartition_by_date(rows: DataFrame, layout: Layout, dates: int = 0) -> DataFrame:
    if layout.date_column:
        rows = rows.repartitionById(
            max(dates, _MIN_TASKS), unix_date(layout.date_column)
        )
    else:
        rows = rows.repartition(1)
    return rows.withColumn(PART, lit(0))


def _repartition_by_file(stored: DataFrame, layout: Layout) -> DataFrame:
    total_bytes = estimate_scan_bytes(stored)
    if not needs_size_measurement(stored, layout, None, total_bytes):
        return one_file_per_date(stored, layout)

    counts = dict(stored.groupBy(layout.date).count().collect())
    file_hash = shiftright(xxhash64("_metadata.file_path"), 1)
    rows = stored.withColumn("_origin", file_hash + col("_metadata.row_index"))
    return _split_into_files(rows, rows, layout, counts, total_bytes)


def _split_into_files(
    rows: DataFrame, sample: DataFrame, layout: Layout, counts: dict, total_bytes: int
) -> DataFrame:
    """Assign one task per file. `counts` holds sample row counts by date; `_origin` is a row ID."""
    stored = rows.drop("_origin")
    rows_per_file = math.ceil(sum(counts.values()) * layout.file_bytes / total_bytes)
    estimated_files = [max(count / rows_per_file, 1) for count in counts.values()]
    file_counts = [
        2 ** round(math.log2(n)) if layout.cluster_by else round(n)
        for n in estimated_files
    ]
    if sum(file_counts) == len(counts):
        partition_bytes = (
            total_bytes * max(counts.values()) // sum(counts.values()) if counts else 0
        )
        return one_file_per_date(stored, layout, counts.keys(), partition_bytes)

    rows = _with_position(rows, sample, layout, rows_per_file, max(file_counts))
    if layout.date_column:
        # One row per date, so this is small enough to broadcast.
        file_ranges = stored.sparkSession.createDataFrame(
            zip(counts, file_counts, accumulate(file_counts), strict=True),
            "_date date, _files int, _end int",
        )
        rows = rows.join(broadcast(file_ranges), layout.date.eqNullSafe(col("_date")))
    else:
        rows = rows.withColumns(
            {"_files": lit(file_counts[0]), "_end": lit(file_counts[0])}
        )
    part = (col("_position") * col("_files")).cast("int")
    if _needs_packed_shuffle(stored.sparkSession, layout.file_bytes):
        parts = [
            (day, i)
            for day, count in zip(counts, file_counts, strict=True)
            for i in range(count)
        ]
        return _shuffle_packed(
            rows.select(*stored.columns, part.alias(PART)), layout, parts
        )
    file_index = col("_end") - col("_files") + part
    rows = rows.select(
        *stored.columns, part.alias(PART), "_origin", file_index.alias("_file")
    )
    return _sort_within_files(
        rows.repartitionById(sum(file_counts), "_file").drop("_file"), layout
    )


def _sort_within_files(rows: DataFrame, layout: Layout) -> DataFrame:
    # A partitioned write preserves the sort order only if it starts with the partition columns.
    sort_columns = layout.cluster_columns or [
        name for name in rows.columns if name == "_origin"
    ]
    return rows.sortWithinPartitions(*layout.partition_by, PART, *sort_columns).drop(
        "_origin"
    )


def interleave_bits(columns: Sequence[Column], bits: int) -> Column:
    """Compute the Z-value of integers below 2^bits; the first is most significant at each level."""
    return reduce(
        operator.add,
        (
            shiftleft(
                column.bitwiseAND(1 << level), level * (len(columns) - 1) + offset
            )
            for offset, column in enumerate(reversed(columns))
            for level in range(bits)
        ),
    )


def _with_position(
    rows: DataFrame,
    sample: DataFrame,
    layout: Layout,
    rows_per_file: int,
    num_files: int,
) -> DataFrame:
    """Add `_position`, uniform over [0, 1) per date: Z-ordered if clustered, else pseudorandom."""
    hash_columns = {
        "_salt": xxhash64("_origin"),
        # Keep short runs of adjacent rows together so they still compress well.
        "_position": hash_fraction(0, shiftright("_origin", 6)),
    }
    rows = rows.withColumns(hash_columns)
    sample = sample.withColumns(hash_columns)
    if not layout.axes:
        return rows

    # Map each axis to a rank with just enough bits to distinguish the files. Salting spreads a
    # skewed value across ranks in proportion to its row count.
    bits = math.ceil(math.log2(num_files) / len(layout.axes))
    orderings = {f"axis_{i}": [*axis, "_salt"] for i, axis in enumerate(layout.axes)}
    boundaries = find_slice_boundaries(
        sample, layout.partition_by, orderings, rows_per_file // 2 + 1, 2**bits
    )
    if boundaries is None:
        return rows
    rank_lookups = {f"_{name}": (name, order) for name, order in orderings.items()}
    z_value = interleave_bits([col(name).cast("long") for name in rank_lookups], bits)
    position = coalesce(z_value / 2.0 ** (bits * len(rank_lookups)), "_position")
    return boundaries.locate(rows, **rank_lookups).withColumn("_position", position)
