"""Apply changes to a stored table, rewriting only the affected parts.

Each function is safe to rerun after an interruption. Those with a `before_write` hook call it
before modifying the table, so that a job can first record what it will need to refresh.
"""

import logging
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    collect_set,
    explode_outer,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    size,
    when,
)

from gridtally.functions.time import is_in_dates
from gridtally.operators.changes import (
    new_rows,
    problem_keys,
    snapshot_diff,
    update_matched,
)
from gridtally.operators.parcels import BUCKET, get_bucket_count, in_buckets
from gridtally.operators.sets import except_distinct
from gridtally.scratch import (
    materialize_lookup,
    broadcast_if_small,
    get_broadcast_threshold,
    materialize,
    estimate_scan_bytes,
)
from gridtally.sources.layout import PART
from gridtally.sources.tables import Dates, Patch, Table, collect_distinct_dates

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]
# Called with the dates about to change and, for partial updates, the affected keys.
BeforeWriteHook = Callable[[Dates | None, DataFrame | None], None]
# Takes keys and their partition dates, and returns the recomputed rows.
Recompute = Callable[[DataFrame, Dates], DataFrame]


def report_keys(table: Table, rows: DataFrame, keys: Sequence[str], label: str) -> None:
    """Write null and duplicate keys in the incoming rows to the table's `key_reports/<label>`."""
    path = f"{table.path}/key_reports/{label}"
    invalid_keys = problem_keys(rows, keys)
    invalid_keys.write.mode("overwrite").parquet(path)
    if not table.spark.read.schema(invalid_keys.schema).parquet(path).isEmpty():
        log.warning("Some keys are null or repeated; they are listed in %s", path)


def upsert_into(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    merge: Transform,
    before_write: BeforeWriteHook | None = None,
    progress: Mapping[str, int] | None = None,
    premerged: bool = False,
    materialized: bool = False,
) -> Dates | None:
    """Upsert changes into the table and return the dates they cover.

    `merge` reduces the union of existing rows and changes to the new rows. It may only combine
    rows with equal, non-null `keys`, and must not change a row's date. If it is not idempotent,
    record `progress` and check it before reapplying the changes. Set `premerged` if the changes
    are already an output of `merge`, and `materialized` if they come from `materialize`.

    A batch typically loads one or two dates in bulk and corrects a few rows in many others. The
    former are fully merged and reclustered. In the latter, only the affected keys are merged.
    """
    table.recover()
    date_col = table.layout.date
    counts = dict(changes.groupBy(date_col).count().collect())
    dates = set(counts) if table.layout.date_column else None

    if table.exists() and not counts:
        table.record_progress(progress)
        return dates
    if not table.exists() or counts.keys().isdisjoint(table.dates()):
        if before_write:
            before_write(dates, None)
        rows = changes if premerged else merge(changes)
        # No existing rows are overwritten, so staging is only needed to record progress.
        if progress:
            table.rewrite(rows, set(counts), progress)
        else:
            largest_share = max(counts.values()) / sum(counts.values()) if counts else 1
            partition_bytes = int(estimate_scan_bytes(changes) * largest_share)
            table.overwrite(
                rows, dates, partition_bytes, stored=premerged and materialized
            )
        return dates

    low_churn_dates = _find_low_churn_dates(table, counts, len(keys))
    high_churn_dates = counts.keys() - low_churn_dates
    patch_changes = changes.filter(is_in_dates(date_col, low_churn_dates))
    rows = patch = None
    if low_churn_dates:
        patch = plan_patch(
            table,
            broadcast(patch_changes.select(*keys)),
            lambda existing: merge(
                existing.unionByName(patch_changes, allowMissingColumns=True)
            ),
            low_churn_dates,
            before_write,
        )
    if high_churn_dates:
        if before_write:
            before_write(high_churn_dates, None)
        bulk_changes = changes.filter(is_in_dates(date_col, high_churn_dates))
        combined = table.read(high_churn_dates).unionByName(
            bulk_changes, allowMissingColumns=True
        )
        # With one row per key on each side, map-side aggregation gains nothing, and the raw rows
        # are narrower to shuffle than the merge's partial aggregates.
        rows = merge(
            _repartition_by_key(combined, keys) if premerged else combined
        ).drop(BUCKET)
    if high_churn_dates or patch:
        table.rewrite(rows, high_churn_dates, progress, patch)
    else:
        table.record_progress(progress)
    return dates


def upsert_prefiltered(
    table: Table,
    changes: DataFrame,
    candidate_keys: DataFrame,
    merge: Transform,
    before_write: BeforeWriteHook | None = None,
) -> Dates:
    """Upsert premerged changes into a date-partitioned table where only `candidate_keys` can match.

    When a date receives many other keys, they skip the merge and are appended as new parts. To
    rerun after an interruption, pass all keys as `candidate_keys`.
    """
    table.recover()
    date_col = table.layout.date
    keys = candidate_keys.columns
    key_lookup = broadcast_if_small(candidate_keys)
    inserts = changes.join(key_lookup, keys, "left_anti")
    counts = dict(inserts.groupBy(date_col).count().collect())
    append_dates = counts.keys() - _find_low_churn_dates(table, counts, len(keys))
    is_append_date = is_in_dates(date_col, append_dates)

    upserts = changes.filter(~is_append_date).unionByName(
        changes.filter(is_append_date).join(key_lookup, keys, "left_semi")
    )
    dates = upsert_into(
        table, materialize(upserts), keys, merge, before_write, premerged=True
    )
    if append_dates:
        if before_write:
            before_write(append_dates, None)
        table.append_parts(inserts.filter(is_append_date), append_dates)
    return {*dates, *append_dates}


def replace_keys(
    table: Table,
    target_keys: DataFrame,
    rows: DataFrame,
    dates: Dates | None = None,
    before_write: BeforeWriteHook | None = None,
    progress: Mapping[str, int] | None = None,
) -> None:
    """Replace the rows matching `target_keys` in `dates`, deleting keys with no replacement rows.

    `target_keys` is read more than once, so it should be materialized.
    """
    if patch := plan_patch(
        table, broadcast_if_small(target_keys), lambda _: rows, dates, before_write
    ):
        table.rewrite(None, progress=progress, patch=patch)
    else:
        table.record_progress(progress)


def recompute_keys(
    table: Table,
    target_keys: DataFrame,
    recompute: Recompute,
    before_write: BeforeWriteHook | None = None,
) -> None:
    """Like `replace_keys`, but for any number of keys.

    `target_keys` must be materialized and include the partition date. High-churn dates are
    rewritten in full, so that the other rows need not be shuffled with their keys.
    """
    table.recover()
    date_col = table.layout.date
    keys = target_keys.drop(*table.layout.partition_by).columns
    counts = dict(target_keys.groupBy(date_col).count().collect())
    low_churn_dates = _find_low_churn_dates(table, counts, len(keys))
    if high_churn_dates := counts.keys() - low_churn_dates:
        if before_write:
            before_write(high_churn_dates, None)
        bulk_keys = broadcast_if_small(
            target_keys.filter(is_in_dates(date_col, high_churn_dates)).select(*keys)
        )
        unchanged = table.read(high_churn_dates).join(bulk_keys, keys, "left_anti")
        table.rewrite(
            unchanged.unionByName(recompute(bulk_keys, high_churn_dates)),
            high_churn_dates,
        )
    if low_churn_dates:
        patch_keys = materialize(
            target_keys.filter(is_in_dates(date_col, low_churn_dates)).select(*keys)
        )
        replace_keys(
            table,
            patch_keys,
            recompute(broadcast_if_small(patch_keys), low_churn_dates),
            low_churn_dates,
            before_write,
        )


def plan_patch(
    table: Table,
    target_keys: DataFrame,
    transform: Transform,
    dates: Dates | None,
    before_write: BeforeWriteHook | None,
) -> Patch | None:
    """Build a patch of the parts changed by applying `transform` to rows matching `target_keys`.

    Existing keys stay in their parts to preserve clustering, and new keys go to the smallest part.
    Keys whose rows are unchanged are ignored. Returns None if nothing changes.
    """
    table.recover()
    keys = list(dict.fromkeys(target_keys.columns + table.layout.partition_by))
    existing = materialize(
        table.read_parts(table.parts(dates)).join(
            target_keys, target_keys.columns, "left_semi"
        )
    )
    updated = materialize(transform(existing.drop(PART)))

    old = existing.withColumn("_sign", lit(-1))
    new = updated.withColumn("_sign", lit(1))
    existing_parts = array_distinct(flatten(collect_set("_homes")))
    changed_keys = materialize_lookup(
        old.unionByName(new, allowMissingColumns=True)
        .groupBy(*updated.columns)
        .agg((F.sum("_sign") != 0).alias("_differs"), collect_set(PART).alias("_homes"))
        .groupBy(*keys)
        .agg(bool_or("_differs").alias("_differs"), existing_parts.alias("_homes"))
        .filter("_differs")
    )
    # Safe to collect: at most one row per file in these dates, plus one per date with a new key.
    affected_parts = (
        changed_keys.select(table.layout.date, explode_outer("_homes"))
        .distinct()
        .collect()
    )
    if not affected_parts:
        return None
    smallest_parts = {
        day: table.smallest_part(day)
        for day, part_no in affected_parts
        if part_no is None
    }
    parts = {
        (day, smallest_parts[day] if part_no is None else part_no)
        for day, part_no in affected_parts
    }
    if before_write:
        before_write({day for day, _ in parts}, changed_keys.select(*keys))

    # If a key spans several parts, redistribute its rows across them by hash.
    part_index = pmod(F.hash(*updated.columns), greatest(size("_homes"), lit(1)))
    fallback_parts = [
        when(is_in_dates(table.layout.date, [day]), part_no)
        for day, part_no in smallest_parts.items()
    ]
    part = coalesce(get("_homes", part_index), *fallback_parts).alias(PART)
    replacements = updated.join(changed_keys, keys).select(*updated.columns, part)
    unchanged = table.read_parts(parts).join(changed_keys, keys, "left_anti")
    return Patch(unchanged.unionByName(replacements), parts)


def _repartition_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    num_buckets = get_bucket_count(rows)
    return (
        in_buckets(rows, keys, num_buckets) if num_buckets else rows.repartition(*keys)
    )


def _find_low_churn_dates(
    table: Table, counts: Mapping[date | None, int], num_key_columns: int
) -> set:
    """Return the least-changed existing dates whose changed keys fit the broadcast threshold."""
    dates_by_churn = sorted(table.dates() & counts.keys(), key=counts.get)
    # Assume eight bytes per key column. A date's keys must fit half a file, in case all are new.
    key_bytes = [8 * num_key_columns * counts[day] for day in dates_by_churn]
    broadcast_cutoff = bisect_right(
        list(accumulate(key_bytes)), get_broadcast_threshold(table.spark)
    )
    file_size_cutoff = bisect_right(key_bytes, (table.layout.file_bytes or 0) / 2)
    return set(dates_by_churn[: min(broadcast_cutoff, file_size_cutoff)])


def append_new_rows(
    table: Table, rows: DataFrame, keys: Sequence[str] | None = None
) -> None:
    """Append the rows that are not already in a date-partitioned table.

    By default, rows are deduplicated and compared on all columns with null-safe equality. If they
    are already unique on non-null `keys`, pass those to compare only the key columns.
    """
    date_column = table.layout.date_column
    if not table.exists():
        inserts = rows if keys else rows.distinct()
    else:
        existing = table.read(collect_distinct_dates(rows, date_column))
        inserts = (
            rows.join(existing, list(keys), "anti")
            if keys
            else except_distinct(rows, existing)
        )
    table.append(inserts.hint("rebalance", date_column))


def update_into(
    table: Table,
    updates: DataFrame,
    keys: Sequence[str],
    before_write: BeforeWriteHook | None = None,
) -> None:
    """Update the matching rows of a date-partitioned table; `updates` has one row per key."""
    date_column = table.layout.date_column
    if date_column not in keys:
        raise ValueError(
            "The key must include the date that the table is partitioned by."
        )
    table.recover()
    updates = materialize(updates)
    existing_keys = (
        table.read(collect_distinct_dates(updates, date_column))
        .select(*keys)
        .distinct()
    )
    matched_keys = existing_keys.join(updates, list(keys), "left_semi")
    if dates := collect_distinct_dates(matched_keys, date_column):
        if before_write:
            before_write(dates, matched_keys)
        table.rewrite(update_matched(table.read(dates), updates, keys), dates)


def sync_into(
    table: Table,
    snapshot: DataFrame,
    keys: Sequence[str],
    stamp: Mapping[str, Column] | None = None,
    before_write: Callable[[DataFrame], None] | None = None,
    progress: Mapping[str, int] | None = None,
) -> None:
    """Sync the table to a snapshot with one row per key by applying inserts, updates and deletes.

    `stamp` defines extra columns, set only on inserted and updated rows. `before_write` receives
    the changed keys. If none change, no data is written; if few do, only their parts are rewritten.
    """
    table.recover()
    stamp = dict(stamp or {})
    if not table.exists():
        if before_write:
            before_write(snapshot.select(*keys))
        table.overwrite(snapshot.withColumns(stamp))
        table.record_progress(progress)
        return

    existing = table.read()
    changes = materialize(snapshot_diff(existing, snapshot, keys))
    counts = dict(changes.groupBy(table.layout.date).count().collect())
    if not counts:
        table.record_progress(progress)
        return
    if before_write:
        before_write(changes.select(*keys))
    upserts = new_rows(changes, keys).withColumns(stamp)
    if (
        len(table.parts()) > 1
        and _find_low_churn_dates(table, counts, len(keys)) == counts.keys()
    ):
        replace_keys(table, changes.select(*keys), upserts, progress=progress)
    else:
        rows = existing.join(changes, list(keys), "left_anti").unionByName(upserts)
        table.rewrite(rows.select(*existing.columns), progress=progress)
