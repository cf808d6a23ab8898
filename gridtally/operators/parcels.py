"""Shuffle narrow rows in compressed blocks, to co-locate equal keys or sort large groups.

Rows take about twenty times their Parquet size in a Spark sort, and several times that Parquet size
in a shuffle. These operators pack them into compressed, pre-sorted blocks (the `_PARCEL` column).
Spark shuffles the blocks, sorts them by first row if needed, and each task unpacks a few at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    from_json,
    inline_outer,
    lit,
    pmod,
    shiftright,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from gridtally.operators.skew import get_max_task_rows
from gridtally.scratch import estimate_scan_bytes
from gridtally.session import ship_module_with_tasks, get_task_count

ship_module_with_tasks(__name__)

PACK_SETTING = "spark.gridtally.packBytes"
DEFAULT_PACK_BYTES = 16 * 2**20

# Column holding the bucket (partition) ID assigned by `in_buckets`.
BUCKET = "_bucket"

Combiner = Callable[[pa.Table], pa.Table]

_GROUP, _PARCEL = "_group", "_parcel"

# Approximate on-disk size of one reading.
_STORED_ROW_BYTES = 10
# Above this limit, a chunk has too few rows per bucket to be worth packing.
_MAX_BUCKETS = 4096
# Serial numbers that differ only in this many low bits hash to the same bucket.
_NEIGHBOUR_BITS = 10

# Approximate amount of data a task sorts at a time.
_CHUNK_BYTES = 64 * 2**20
# Each sorted run (a group's rows within a chunk) is split into this many blocks. One block per run
# is unpacked at a time, so a task holds about 1 / _BLOCKS_PER_RUN of the group uncompressed.
_BLOCKS_PER_RUN = 16
# Blocks with fewer rows than this compress poorly.
_MIN_ROWS = 2048
_BATCH_ROWS = 10_000
# Candidate decimal scale factors for a block's doubles, and the sample size used to choose one.
_SCALES, _PROBES = 10 ** np.arange(7), 100


def get_bucket_count(rows: DataFrame) -> int:
    """Return the bucket count for `in_buckets`, or 0 if a regular shuffle is preferable."""
    spark = rows.sparkSession
    scan_bytes = estimate_scan_bytes(rows)
    min_bytes = int(spark.conf.get(PACK_SETTING, str(DEFAULT_PACK_BYTES)))
    task_bytes = get_max_task_rows(spark) * _STORED_ROW_BYTES
    return (
        get_task_count(spark, scan_bytes, task_bytes)
        if min_bytes < scan_bytes <= _MAX_BUCKETS * task_bytes
        else 0
    )


def in_buckets(
    rows: DataFrame,
    keys: Sequence[str],
    buckets: int,
    thin: Combiner | None = None,
    serial: str | None = None,
) -> DataFrame:
    """Hash-partition rows by `keys` into one partition per bucket, adding the `BUCKET` column.

    Grouping by `BUCKET`, or joining on it with the output of `colocate_with_buckets`, then needs no
    shuffle. `thin` is a map-side combiner: it takes a key-sorted chunk and returns the rows to keep.

    If there are few rows per key, pass an integer key column as `serial`. Nearby values then share
    a bucket; otherwise compression degrades as the bucket count grows. The resulting buckets are
    incompatible with `colocate_with_buckets`.
    """
    grouped = rows.withColumn(_GROUP, _bucket_id(rows, keys, buckets, serial))
    schema = grouped.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    order = [_GROUP, *keys]
    blocks = grouped.mapInArrow(
        lambda batches: _pack(batches, order, _CHUNK_BYTES, 1, thin),
        grouped.select(*order).schema.toNullable().add(_PARCEL, "binary"),
    )

    @arrow_udf(ArrayType(schema))
    def unpack_block(identical_blocks: pa.Array) -> pa.Scalar:
        records = (
            _deserialize_table(identical_blocks[0], arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )
        return pa.ListArray.from_arrays([0, len(records)], records)[0]

    partitioned = blocks.select(col(_GROUP).alias(BUCKET), _PARCEL).repartitionById(
        buckets, BUCKET
    )
    # A window preserves the output partitioning, whereas `mapInArrow` would force another shuffle.
    unpacked = partitioned.withColumn(
        _PARCEL, unpack_block(_PARCEL).over(Window.partitionBy(BUCKET, _PARCEL))
    )
    return unpacked.select(inline_outer(_PARCEL), BUCKET).drop(_GROUP)


def colocate_with_buckets(
    rows: DataFrame, bucketed: DataFrame, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Co-partition a small DataFrame with `bucketed` on `keys`, without packing its rows."""
    bucket = _bucket_id(bucketed, keys, buckets)
    return rows.withColumn(BUCKET, bucket).repartitionById(buckets, BUCKET)


def sorted_groups(
    rows: DataFrame,
    group: Column,
    groups: Sequence[int],
    order: Sequence[str],
    portion_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Repartition into one partition per ID in `groups`, sorted by `order` ascending, nulls first.

    `group` must evaluate to a non-null integer ID. If `order` is empty, each task streams its blocks
    in arrival order without buffering, regardless of group size.
    """
    order = [_GROUP, *order]
    grouped = rows.withColumn(_GROUP, group.cast("long"))
    key_schema = grouped.select(*order).schema.toNullable()
    schema = grouped.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    blocks = grouped.mapInArrow(
        lambda batches: _pack(batches, order, portion_bytes),
        key_schema.add(_PARCEL, "binary"),
    )
    group_ids = from_json(lit(str(list(groups))), "array<bigint>")
    partitioned = blocks.repartitionById(
        len(groups), array_position(group_ids, col(_GROUP)).cast("int")
    )
    if order == [_GROUP]:
        unsorted = partitioned.mapInArrow(
            lambda batches: _unpack_unsorted(batches, arrow_schema), schema
        )
        return unsorted.drop(_GROUP)
    unpacked = partitioned.sortWithinPartitions(*order).mapInArrow(
        lambda batches: _unpack(batches, arrow_schema, order, portion_bytes), schema
    )
    return unpacked.drop(_GROUP)


def _bucket_id(
    rows: DataFrame, keys: Sequence[str], buckets: int, serial: str | None = None
) -> Column:
    """Hash keys to a bucket ID, casting to their types in `rows` so hashes match across DataFrames."""
    typed_keys = {key: col(key).try_cast(rows.schema[key].dataType) for key in keys}
    if serial:
        typed_keys[serial] = shiftright(typed_keys[serial], _NEIGHBOUR_BITS)
    return pmod(F.hash(*typed_keys.values()), lit(buckets))


def _pack(
    batches: Iterable[pa.RecordBatch],
    order: list[str],
    portion_bytes: int,
    blocks_per_run: int = _BLOCKS_PER_RUN,
    thin: Combiner | None = None,
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_batches(batches, portion_bytes):
        chunk = chunk.take(_sort_indices(chunk, order))
        chunk = thin(chunk) if thin else chunk
        group_offsets = np.unique(chunk[_GROUP].to_numpy(), return_index=True)[
            1
        ].tolist()
        block_offsets = []
        for group_start, end in pairwise([*group_offsets, len(chunk)]):
            rows_per_block = max(
                math.ceil((end - group_start) / blocks_per_run), _MIN_ROWS
            )
            block_offsets.extend(range(group_start, end, rows_per_block))
        blocks = [
            _serialize_table(chunk[start:end])
            for start, end in pairwise([*block_offsets, len(chunk)])
        ]
        block_keys = chunk.select(order).take(block_offsets)
        yield from block_keys.append_column(
            _PARCEL, pa.array(blocks, pa.binary())
        ).to_batches()


def _unpack(
    batches: Iterable[pa.RecordBatch],
    schema: pa.Schema,
    order: list[str],
    portion_bytes: int,
) -> Iterator[pa.RecordBatch]:
    buffer, remaining_bytes = [], portion_bytes
    for current_block in (
        _deserialize_table(block, schema)
        for batch in batches
        for block in batch[_PARCEL]
    ):
        buffer.append(current_block)
        remaining_bytes -= current_block.nbytes
        if remaining_bytes <= 0:
            table = _flush_buffer(buffer)
            sorted_indices = _sort_indices(table, order)
            # Blocks arrive sorted by first row, so rows that sort before this block are safe to emit.
            emit_count = pc.index(
                sorted_indices, len(table) - len(current_block)
            ).as_py()
            yield from table.take(sorted_indices[:emit_count]).to_batches(_BATCH_ROWS)
            buffer.append(table.take(sorted_indices[emit_count:]))
            remaining_bytes = max(portion_bytes, buffer[0].nbytes)
    if buffer:
        table = _flush_buffer(buffer)
        yield from table.take(_sort_indices(table, order)).to_batches(_BATCH_ROWS)


def _unpack_unsorted(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch[_PARCEL]):
        yield from _deserialize_table(block, schema).to_batches(_BATCH_ROWS)


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], portion_bytes: int
) -> Iterator[pa.Table]:
    buffer, remaining_bytes = [], portion_bytes
    for batch in filter(len, batches):
        buffer.append(pa.Table.from_batches([batch]))
        remaining_bytes -= batch.nbytes
        if remaining_bytes <= 0:
            yield _flush_buffer(buffer)
            remaining_bytes = portion_bytes
    if buffer:
        yield _flush_buffer(buffer)


def _flush_buffer(buffer: list[pa.Table]) -> pa.Table:
    """Concatenate the buffered tables, then clear the buffer to avoid keeping two copies in memory."""
    table = pa.concat_tables(buffer).combine_chunks()
    buffer.clear()
    return table


def _sort_indices(rows: pa.Table, order: list[str]) -> pa.Array:
    keys = [(name, "ascending") for name in order]
    return pc.sort_indices(rows, sort_keys=keys, null_placement="at_start")


def _serialize_table(rows: pa.Table) -> bytes:
    """Serialize rows to compressed Parquet, omitting all-null columns.

    Repeats of a row's first double (e.g. a channel copying the reading value) are stored as flags.
    """
    columns, encodings, reference_index = {}, {}, None
    for index, values in enumerate(rows.columns):
        if values.type == pa.float64() and values.null_count < len(rows):
            if reference_index is None:
                reference_index = index
            else:
                columns[f"{index}={reference_index}"], values = _encode_repeats(
                    values, rows[reference_index]
                )
            scale, integers, values = _encode_decimals(values)
            columns[f"{index}/{scale}"] = integers
            # Consecutive measurements vary too much for delta encoding to save space.
            encodings[f"{index}/{scale}"] = "BYTE_STREAM_SPLIT"
        if values.null_count < len(rows):
            columns[str(index)] = values
            if pa.types.is_integer(values.type):
                encodings[str(index)] = "DELTA_BINARY_PACKED"
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(columns),
        sink,
        use_dictionary=[name for name in columns if name not in encodings],
        column_encoding=encodings,
        compression="none",
        write_statistics=False,
        store_schema=False,
    )
    return pa.Codec("zstd", 3).compress(sink.getvalue(), asbytes=True)


def _deserialize_table(block: pa.Scalar, schema: pa.Schema) -> pa.Table:
    reader = pa.BufferReader(
        pa.input_stream(block.as_buffer(), compression="zstd").read()
    )
    encoded = pq.ParquetFile(reader).read(use_threads=False)
    columns = {}
    for name, values in zip(encoded.column_names, encoded.columns, strict=True):
        name, _, reference_index = name.partition("=")
        index, *scale = map(int, name.split("/"))
        if reference_index:
            values = pc.if_else(values, columns[int(reference_index)], None)
        values = values.cast(schema.field(index).type)
        if scale:
            values = pc.divide(values, float(*scale))
        columns[index] = (
            pc.coalesce(columns[index], values) if index in columns else values
        )
    for index in set(range(len(schema))) - columns.keys():
        columns[index] = pa.nulls(len(encoded), schema.field(index).type)
    return pa.table([columns[index] for index in range(len(schema))], schema=schema)


def _encode_repeats(
    values: pa.ChunkedArray, reference_values: pa.ChunkedArray
) -> tuple[pa.Array, pa.ChunkedArray]:
    """Return a mask of the doubles bitwise equal to `reference_values`, and the remaining values."""
    bits = [
        doubles.combine_chunks().view(pa.int64())
        for doubles in (values, reference_values)
    ]
    is_repeat = pc.equal(*bits).fill_null(False)
    return is_repeat, pc.if_else(is_repeat, None, values)


def _encode_decimals(values: pa.ChunkedArray) -> tuple[int, pa.Array, pa.ChunkedArray]:
    """Losslessly encode doubles as fixed-point; return the scale, integers and unencoded values."""

    def to_fixed_point(
        doubles: np.ndarray, scale: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        integers = np.rint(
            np.where(np.abs(doubles) < 2**32, doubles, 0) * scale
        ).astype(np.int64)
        return integers, (integers / scale).view(np.int64) == doubles.view(np.int64)

    doubles = values.to_numpy()
    sample = doubles[~np.isnan(doubles)][:_PROBES]
    exact_counts = to_fixed_point(sample, _SCALES[:, None])[1].sum(axis=1)
    # Use the smallest near-optimal scale, so a few outliers do not add digits to every value.
    scale = _SCALES[np.argmax(exact_counts >= 0.9 * exact_counts.max())]
    integers, is_exact = to_fixed_point(doubles, scale)
    return (
        int(scale),
        pa.array(integers, mask=~is_exact),
        pc.if_else(pa.array(is_exact), None, values),
    )
