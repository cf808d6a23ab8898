"""Run NumPy code on a text column inside Spark tasks, in slices of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gridtally.llm.arrays import slice_by_budget
from gridtally.session import configure

# Intermediate arrays are tens of times larger than their slice and should fit in the CPU cache.
SLICE_BYTES = 2**18
SLICE_ROWS = 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_for_texts(spark: SparkSession) -> SparkSession:
    """Apply the library defaults and a small Arrow batch size, unless the user has set one."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "2m")
    return configure(spark)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its class, so executors don't need it installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def sanitize_text(column: str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    has_collision = base_name.lower() in {name.lower() for name in df.columns}
    return f"{base_name}_{uuid4().hex}" if has_collision else base_name


def apply_document_filter(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], *extra_columns: str
) -> DataFrame:
    """Apply a transform that filters rows or edits text, returning exactly the columns of `docs`.

    The transform receives `doc_id`, `text` and `extra_columns`. The remaining columns are packed
    into a struct so that output columns with the same name cannot overwrite them.
    """
    input_columns = ["doc_id", "text", *extra_columns]
    passthrough_columns = [name for name in docs.columns if name not in input_columns]
    packed = struct(
        *["`{}`".format(name.replace("`", "``")) for name in passthrough_columns]
    )
    result = transform(docs.select(*input_columns, packed.alias("others")))
    return result.select(
        *[
            name if name in input_columns else col("others")[name].alias(name)
            for name in docs.columns
        ]
    )


def text_slices(texts: pa.Array, max_rows: int = SLICE_ROWS) -> Iterator[slice]:
    """Slice a batch of texts at row boundaries; a long text is never split."""
    costs = pc.binary_length(texts).to_numpy() + SLICE_BYTES // max_rows
    return slice_by_budget(costs, SLICE_BYTES)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches based on the size of their `text` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            yield batch[row_slice]


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., dict],
    input_columns: list[Column],
    schema: str,
    max_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add the columns in `schema` to `df` using an Arrow UDF, without a shuffle.

    `compute` receives a slice of each input column as an Arrow array, text first, and returns a
    dict mapping each new column name to its values.
    """
    configure_for_texts(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute_batch(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice in text_slices(columns[0], max_rows):
            values = compute(*(column[row_slice] for column in columns))
            arrays = [pa.array(values[field.name], field.type) for field in fields]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    # Wrap the UDF in explode() to block filter pushdown, which would evaluate it twice.
    result_column = unique_column_name(df, "computed")
    udf_result = explode(array(arrow_udf(compute_batch, result_type)(*input_columns)))
    columns = {name: col(result_column)[name] for name in result_type.names}
    return (
        df.withColumn(result_column, udf_result)
        .withColumns(columns)
        .drop(result_column)
    )
