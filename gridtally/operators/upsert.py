"""Reduce a change log to one current row per key.

Each operator is a single max aggregation. Changes to a hot key are therefore combined before the
shuffle, and the same operator can merge its output with further changes. The result is the same
however the changes are ordered, batched or replayed.

The partial aggregates are several times wider than the input rows. Changes already partitioned by
`shuffle_changes` or `in_buckets` are aggregated locally, so those partials are never shuffled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, nullif, struct

from gridtally.functions.values import latest_entry
from gridtally.operators.parcels import BUCKET, get_bucket_count, in_buckets
from gridtally.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

_AS_OF = "_as_of_"

# A key is hot if it has more than this many changes in a single batch packed by a task.
_HOT_KEY_THRESHOLD = 64


def shuffle_changes(
    changes: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    serial: str | None = None,
) -> DataFrame:
    """Co-locate each key's changes using a packed shuffle. Small inputs are returned unchanged.

    When a hot key's changes differ only in `order` and `value`, at most two are shuffled: the last
    when sorted by those columns, and the last with a non-null value. See `in_buckets` for `serial`.
    """
    if not (buckets := get_bucket_count(changes)):
        return changes
    return in_buckets(
        changes,
        keys,
        buckets,
        lambda rows: _prune_superseded_changes(rows, keys, order, value),
        serial,
    )


def latest_rows(
    changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entire latest row for each key, so a newer null overwrites an older value.

    `order_by` lists the sequence column and any tie-breakers. Remaining ties are broken by the
    other columns, from left to right. The largest value is kept, and nulls sort first.
    """
    columns = changes.drop(BUCKET).columns
    payload = [name for name in columns if name not in (*keys, *order_by)]
    latest = _group_by_key(changes, keys).agg(
        F.max(struct(*order_by, *payload)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*columns)


def merge_latest_values(
    changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest non-null value of each column per key, so nulls never overwrite values.

    A change older than the current row may still hold the latest value for one column. The output
    therefore has a metadata column per value, holding that value's version (its `order_by` values),
    or null if it equals the row's version. To merge more changes, union them with the output using
    `allowMissingColumns=True` and call this function again.
    """
    columns = drop_merge_metadata(changes).drop(BUCKET).columns
    payload = [name for name in columns if name not in (*keys, *order_by)]
    version = struct(*order_by) if len(order_by) > 1 else col(order_by[0])

    agg_exprs = []
    for name in payload:
        as_of_col = _AS_OF + name
        as_of = (
            coalesce(as_of_col, version) if as_of_col in changes.columns else version
        )
        agg_exprs.append(latest_entry(name, as_of).alias(name))
    merged_df = _group_by_key(changes, keys).agg(
        F.max(version).alias("_position"), *agg_exprs
    )

    latest = (
        col("_position.*") if len(order_by) > 1 else col("_position").alias(order_by[0])
    )
    return merged_df.select(
        *keys,
        latest,
        *[col(name)["value"].alias(name) for name in payload],
        *[
            nullif(col(name)["as_of"], "_position").alias(_AS_OF + name)
            for name in payload
        ],
    ).select(*columns, *[_AS_OF + name for name in payload])


def drop_merge_metadata(rows: DataFrame) -> DataFrame:
    """Drop the metadata columns added by `merge_latest_values`."""
    return rows.drop(*[name for name in rows.columns if name.startswith(_AS_OF)])


def _group_by_key(changes: DataFrame, keys: Sequence[str]) -> GroupedData:
    return changes.groupBy(*keys, *[BUCKET] * (BUCKET in changes.columns))


def _prune_superseded_changes(
    rows: pa.Table, keys: Sequence[str], order: str, value: str
) -> pa.Table:
    """Drop superseded changes for hot keys. `rows` must be sorted by key."""
    if len(rows) <= _HOT_KEY_THRESHOLD:
        return rows
    is_same_key = np.ones(len(rows) - _HOT_KEY_THRESHOLD, bool)
    for later, earlier in (
        (rows[key][_HOT_KEY_THRESHOLD:], rows[key][:-_HOT_KEY_THRESHOLD])
        for key in keys
    ):
        both_null = pc.and_(later.is_null(), earlier.is_null())
        is_same_key &= pc.coalesce(pc.equal(later, earlier), both_null).to_numpy()
    if not is_same_key.any():
        return rows

    is_hot = np.convolve(is_same_key, np.ones(_HOT_KEY_THRESHOLD + 1, bool))
    hot = rows.filter(is_hot)
    # Match Spark's ordering: nulls sort first and NaN sorts last.
    ranks = {
        name: pc.rank(hot[name], tiebreaker="dense").to_numpy()
        * hot[name].is_valid().to_numpy()
        for name in hot.column_names
    }
    value_ranks = ranks.pop(value)
    order_ranks = ranks.pop(order)
    group_ranks = np.array([*ranks.values()])
    hot_idx = np.flatnonzero(is_hot)
    keep_mask = ~is_hot
    for sort_keys in (
        [value_ranks, order_ranks],
        [value_ranks, order_ranks, value_ranks > 0],
    ):
        sorted_idx = np.lexsort([*sort_keys, *group_ranks])
        is_last = np.append(np.diff(group_ranks[:, sorted_idx]).any(axis=0), True)
        keep_mask[hot_idx[sorted_idx[is_last]]] = True
    return rows.filter(keep_mask)
