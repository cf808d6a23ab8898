"""Reshape between long and wide formats, and expand entities over regular time grids.

Every operator is a projection or a generator, so none needs a shuffle or a cross join, and all
support streaming DataFrames.
"""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_from_arrays,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from gridtally.functions.time import to_micros, add_duration


def spread_to_columns(
    df: DataFrame, label_col: str, value_col: str, columns_by_label: Mapping[str, str]
) -> DataFrame:
    """Add one column per label, containing the row's value if its label matches, otherwise null."""
    row_label = col(label_col)
    row_value = col(value_col)
    return df.withColumns(
        {
            column: when(row_label == label, row_value)
            for label, column in columns_by_label.items()
        }
    )


def unpivot_structs(
    df: DataFrame, label_col: str, structs_by_label: Mapping[str, str]
) -> DataFrame:
    """Unpivot struct columns into one row per label, flattening the fields of that label's struct."""
    exploded = explode(
        map_from_arrays(lit(list(structs_by_label)), array(*structs_by_label.values()))
    )
    id_cols = [name for name in df.columns if name not in structs_by_label.values()]
    return df.select(*id_cols, exploded.alias(label_col, "_fields")).select(
        *id_cols, label_col, "_fields.*"
    )


def explode_timestamps(
    entities: DataFrame,
    output_col: str,
    start: datetime,
    end: datetime,
    step: timedelta,
) -> DataFrame:
    """Explode each row into one row per timestamp from `start` to `end` inclusive, `step` apart."""
    count = (end - start) // step + 1
    step_indices = sequence(lit(0), lit(count - 1)) if count > 0 else array()
    offset_micros = col(output_col).cast("long") * to_micros(step)
    return entities.withColumn(output_col, explode(step_indices)).withColumn(
        output_col, timestamp_micros(unix_micros(lit(start)) + offset_micros)
    )


def explode_dates(
    entities: DataFrame, output_col: str, start: date | str, end: date | str
) -> DataFrame:
    """Explode each row into one row per date from `start` to `end` inclusive (dates or column names)."""
    start, end = (
        col(bound) if isinstance(bound, str) else lit(bound) for bound in (start, end)
    )
    return entities.withColumn(
        output_col, explode(when(start <= end, sequence(start, end)))
    )


def explode_periods(
    entities: DataFrame,
    output_cols: tuple[str, str],
    start: datetime,
    stop: datetime,
    duration: timedelta,
) -> DataFrame:
    """Explode each row into consecutive periods that start before `stop`; the last is not truncated.

    `output_cols` names the period start and end columns.
    """
    start_col, end_col = output_cols
    period_starts = explode_timestamps(
        entities, start_col, start, stop - timedelta(microseconds=1), duration
    )
    return period_starts.withColumn(end_col, add_duration(start_col, duration))
