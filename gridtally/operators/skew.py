"""Handle data skew by isolating, salting or slicing groups that are too large for one task.

Group sizes are estimated from a sample, which only affects how work is distributed across tasks.
Every row is still processed, and results are exact regardless of which groups count as large.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from gridtally.functions.draws import hash_fraction
from gridtally.scratch import materialize_lookup, materialize, estimate_scan_bytes
from gridtally.session import get_task_count

LARGE_GROUP_SETTING = "spark.gridtally.largeGroupRows"
DEFAULT_LARGE_GROUP_ROWS = 250_000
TASK_ROWS_SETTING = "spark.gridtally.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

SALT = "_salt"

# Approximate minimum size of a row on disk.
_STORED_ROW_BYTES = 4
# Expected sample size for a group at the threshold, giving an estimation error of about 7%.
_SAMPLE_SIZE_AT_LIMIT = 200
# No shuffle has more tasks than this, so more slices per group would not add parallelism.
_MAX_SLICES = 2**17
# Target number of sampled rows for choosing a group's boundaries; higher if it has many slices.
_CANDIDATES, _CANDIDATES_PER_SLICE = 20_000, 5

_SAMPLING_SEED, _THINNING_SEED = 1, 2


def get_large_group_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(LARGE_GROUP_SETTING, str(DEFAULT_LARGE_GROUP_ROWS)))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the approximate row limit for a task that must buffer all of its rows."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def fits_broadcast(dimension: DataFrame) -> bool:
    """Return whether the dimension's scan size is at most half of Spark's broadcast threshold."""
    limit = (
        dimension.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return 2 * estimate_scan_bytes(dimension) <= limit


def repartition_for_explode(rows: DataFrame, *keys: str, growth: Column) -> DataFrame:
    """Repartition before an explode, where Spark would pick too few tasks based on input size.

    `growth` is the number of output rows per input row. One pass sums it to size the partitions.
    """
    spark = rows.sparkSession
    total = rows.agg(F.sum(growth)).first()[0]
    return rows.repartition(
        get_task_count(spark, total or 0, get_max_task_rows(spark)), *keys
    )


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key, scaling the partition count with the input to keep task size stable.

    Intended for stages that buffer their rows several times, such as chained aggregations.
    """
    spark = rows.sparkSession
    task_bytes = get_max_task_rows(spark) * _STORED_ROW_BYTES
    return rows.repartition(
        get_task_count(spark, estimate_scan_bytes(rows), task_bytes), *keys
    )


def split_large_groups(
    rows: DataFrame, keys: Sequence[str], row_key: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame | None]:
    """Split the rows into groups that fit in one task and large groups (None if there are none).

    Pass `row_key` if there are columns that identify a row within its group.
    """
    large_df = _find_large_groups(rows, keys, row_key)
    if large_df is None:
        return rows, None
    condition = _group_id(rows, keys) == col("_group")
    return rows.join(large_df, condition, "left_anti"), rows.join(
        large_df, condition, "left_semi"
    )


def salt_skewed_keys(
    facts: DataFrame,
    dimensions: Sequence[DataFrame],
    keys: Sequence[str],
    row_key: Sequence[str] = (),
    skew_sample: DataFrame | None = None,
) -> list[DataFrame]:
    """Add a `SALT` column to the facts and dimensions, for use as an additional join key.

    A hot key gets one salt per task it needs. Its fact rows are distributed across those salts,
    and its dimension rows are replicated for each. All other rows get salt 0, as does every row if
    the dimensions will be broadcast. Pass `row_key` if there are columns that identify a fact row
    within its key. Pass the result of `materialize_skew_sample`, if available, as `skew_sample` to
    avoid an extra scan of the facts.
    """
    can_broadcast = all(map(fits_broadcast, dimensions))
    large_df = (
        None if can_broadcast else _find_large_groups(facts, keys, row_key, skew_sample)
    )
    if large_df is None:
        return [rows.withColumn(SALT, lit(0)) for rows in (facts, *dimensions)]

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        joined_df = rows.join(large_df, _group_id(facts, keys) == col("_group"), "left")
        return joined_df.withColumn(SALT, salt).drop(*large_df.columns)

    num_salts = coalesce("_tasks", lit(1))
    # Unlike a random number, both the hash and the partition ID are stable across task retries.
    tagged_df = facts.withColumn(
        SALT, xxhash64(*row_key) if row_key else spark_partition_id()
    )
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    return [
        with_salt(tagged_df, pmod(SALT, num_salts)),
        *[with_salt(rows, exploded_salts) for rows in dimensions],
    ]


def materialize_skew_sample(
    rows: DataFrame, keys: Sequence[str], row_key: Sequence[str], label_col: str
) -> DataFrame:
    """Materialize the skew detection sample and all distinct `label_col` values in one pass."""
    is_sampled = _is_sampled(
        keys, row_key, get_large_group_threshold(rows.sparkSession)
    )
    columns = [when(is_sampled, col(name)).alias(name) for name in (*keys, *row_key)]
    return materialize(rows.select(label_col, *columns).distinct())


@dataclass(frozen=True)
class SliceBoundaries:
    """Sorted range boundaries of each large group, for one or more sort orders."""

    group_id: Column | None
    points: DataFrame
    slices: int

    def locate(
        self, rows: DataFrame, **searches: tuple[str, Sequence[str]]
    ) -> DataFrame:
        """Add a slice index column for each `name=(ordering, columns)` argument.

        The index is less than `slices`, non-decreasing in `columns`, and null for small groups.
        """
        columns = rows.columns
        if self.group_id is None:
            array_cols = [name for name in self.points.columns if name != "_group"]
            rows = rows.withColumns(
                {name: self.points.select(name).scalar() for name in array_cols}
            )
        else:
            rows = rows.join(self.points, self.group_id == col("_group"), "left")
        for name, (ordering, order) in searches.items():
            rows = self._search(rows, name, col(f"_cuts_{ordering}"), _sort_key(order))
        return rows.select(*columns, *searches)

    def _search(
        self, rows: DataFrame, name: str, boundaries: Column, value: Column
    ) -> DataFrame:
        """Count the boundaries <= `value` with a binary search, unrolled to support codegen."""
        index = col(name)
        rows = rows.withColumns(
            {"_sought": value, name: when(boundaries.isNotNull(), 0)}
        )
        for power in reversed(range((self.slices - 1).bit_length())):
            should_advance = get(boundaries, index + (2**power - 1)) <= col("_sought")
            rows = rows.withColumn(
                name, index + when(should_advance, 2**power).otherwise(0)
            )
        # Exploding a one-element array blocks predicate pushdown. Otherwise, a downstream filter
        # expression would double in size with each search step it is pushed through.
        return rows.withColumn(name, explode(array(index)))


def find_slice_boundaries(
    rows: DataFrame,
    keys: Sequence[str],
    orderings: Mapping[str, Sequence[str]],
    limit: int | None = None,
    slices: int | None = None,
) -> SliceBoundaries | None:
    """Compute boundaries that evenly split each group with more than `limit` distinct rows.

    Return None if there is no such group. By default, `slices` is chosen so that several slices of
    the largest group fit in one task.
    """
    columns = list(
        dict.fromkeys(name for order in orderings.values() for name in order)
    )
    limit = limit or get_large_group_threshold(rows.sparkSession)
    if _is_small_input(rows):
        return None
    sample_df = materialize(_sample(rows, keys, columns, limit))
    large_df = _estimate_group_sizes(sample_df, limit)
    max_tasks = large_df.agg(F.max("_tasks")).first()[0]
    if max_tasks is None:
        return None
    slices = slices or min(4 * max_tasks, _MAX_SLICES)

    target_sample_size = max(_CANDIDATES, _CANDIDATES_PER_SLICE * slices)
    downsampled_df = sample_df.join(materialize_lookup(large_df), "_group").filter(
        hash_fraction(_THINNING_SEED, *columns) * col("_sampled") < target_sample_size
    )
    sort_keys = {f"_cuts_{name}": _sort_key(order) for name, order in orderings.items()}
    candidates = downsampled_df.groupBy("_group").agg(
        *[sort_array(collect_list(key)).alias(name) for name, key in sort_keys.items()]
    )
    bounds = candidates.withColumns(
        {name: _quantiles(col(name), slices) for name in sort_keys}
    )
    return SliceBoundaries(
        _group_id(rows, keys) if keys else None, materialize_lookup(bounds), slices
    )


def with_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Add a `_slice` index that follows `order` in large groups; return None if there are none."""
    boundaries = find_slice_boundaries(rows, keys, {"order": order})
    return boundaries and boundaries.locate(rows, _slice=("order", order))


def _find_large_groups(
    rows: DataFrame,
    keys: Sequence[str],
    row_key: Sequence[str],
    skew_sample: DataFrame | None = None,
) -> DataFrame | None:
    """Return each large `_group` and the number of `_tasks` it needs, or None if there are none."""
    if _is_small_input(rows):
        return None
    limit = get_large_group_threshold(rows.sparkSession)
    sample_df = _sample(
        rows if skew_sample is None else skew_sample, keys, row_key, limit
    )
    large_df = materialize_lookup(_estimate_group_sizes(sample_df, limit))
    return None if large_df.isEmpty() else large_df


def _is_small_input(rows: DataFrame) -> bool:
    """Return whether the input is too small to sample: fewer bytes than the row count threshold."""
    return estimate_scan_bytes(rows) < get_large_group_threshold(rows.sparkSession)


def _sample(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], limit: int
) -> DataFrame:
    """Sample distinct values of `columns` per `_group`, or sample rows if `columns` is empty."""
    group = _group_id(rows, keys).alias("_group")
    if not columns:
        return rows.select(group).sample(
            min(1.0, _SAMPLE_SIZE_AT_LIMIT / limit), _SAMPLING_SEED
        )
    return (
        rows.filter(_is_sampled(keys, columns, limit))
        .select(group, *columns)
        .distinct()
    )


def _is_sampled(keys: Sequence[str], columns: Sequence[str], limit: int) -> Column:
    """Build a hash filter that, unlike `sample()`, is pushed through aggregations to the scan."""
    return (
        hash_fraction(_SAMPLING_SEED, *keys, *columns) < _SAMPLE_SIZE_AT_LIMIT / limit
    )


def _estimate_group_sizes(sample_df: DataFrame, limit: int) -> DataFrame:
    """Return the groups above `limit`, with their sampled row counts and required task counts."""
    tasks = ceil(count("*") / min(limit, _SAMPLE_SIZE_AT_LIMIT))
    sizes = sample_df.groupBy("_group").agg(
        count("*").alias("_sampled"), tasks.alias("_tasks")
    )
    return sizes.filter(col("_tasks") > 1)


def _quantiles(sorted_values: Column, slices: int) -> Column:
    """Split a sorted array into equal slices and return the first value of each but the first."""

    def slice_index(position: Column) -> Column:
        return floor(position * slices / size(sorted_values))

    return F.filter(
        sorted_values, lambda _, i: (i > 0) & (slice_index(i) > slice_index(i - 1))
    )


def _group_id(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys into a null-safe join key. Collisions only affect how work is distributed.

    The keys are cast to their types in `rows`, so equal keys in other DataFrames hash the same.
    """
    return xxhash64(
        lit(0), *[col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )


def _sort_key(order: Sequence[str]) -> Column:
    if len(order) == 1:
        return col(order[0])
    return struct(*[col(name).alias(f"part_{i}") for i, name in enumerate(order)])
