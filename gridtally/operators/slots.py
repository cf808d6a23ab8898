"""Range operations on numbered time slots, such as quarter-hours or days.

A range runs from `first_slot` (inclusive) to `end_slot` (exclusive). Each operator first aggregates
to at most one row per key and slot. Window partitions are therefore bounded by the number of slots
rather than a key's row count, and a range costs the same whether it spans an hour or thirty years.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    count_if,
    explode,
    inline,
    isnotnull,
    lead,
    lit,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
)

from gridtally.functions.values import ColumnOrName, as_column, bit_mask, floor_div
from gridtally.operators.joins import salted_lookup_join

# Twelve hours of quarter-hours, so a meter upload aggregates to one bitmap word before the shuffle.
SLOTS_PER_WORD = 48


def word_index(slot: ColumnOrName) -> Column:
    return floor_div(slot, SLOTS_PER_WORD)


def slot_bit(slot: ColumnOrName) -> Column:
    """Return the slot's bit mask within its bitmap word."""
    return bit_mask(pmod(slot, lit(SLOTS_PER_WORD)))


def build_slot_bitmaps(df: DataFrame, keys: Sequence[str], slot: Column) -> DataFrame:
    """Build a bitmap (`bits`) of occupied slots for each key and `word` index."""
    return df.groupBy(*keys, word_index(slot).alias("word")).agg(
        bit_or(slot_bit(slot)).alias("bits")
    )


def find_occupied_ranges(df: DataFrame, keys: Sequence[str], slot: Column) -> DataFrame:
    """Return the maximal ranges of consecutive occupied slots for each key."""
    bits = F.col("bits")
    edges = F.col("edges")
    offset = F.col("word") * SLOTS_PER_WORD
    transitions = bits.bitwiseXOR(shiftleft(bits, 1))
    positions = sequence(lit(0), lit(SLOTS_PER_WORD))
    # Bit transitions come in pairs: 0 to 1 at the start of a range, and 1 to 0 at its end.
    word_ranges = (
        build_slot_bitmaps(df, keys, slot)
        .withColumn(
            "edges", F.filter(positions, lambda pos: bit_get(transitions, pos) == 1)
        )
        .withColumn("pair", explode(sequence(lit(0), size(edges) - 2, lit(2))))
        .select(
            *keys,
            (offset + edges[F.col("pair")]).alias("first_slot"),
            (offset + edges[F.col("pair") + 1]).alias("end_slot"),
        )
    )
    return _merge_adjacent_ranges(word_ranges, keys)


def with_slots_before(
    probe_df: DataFrame, events_df: DataFrame, keys: Sequence[str], slot: str
) -> DataFrame:
    """Add `slots_before` to `probe_df`: how many earlier slots the key occupies in `events_df`."""
    probe_df = probe_df.withColumn("word", word_index(slot))
    bitmaps = (
        events_df.select(
            *keys, word_index(slot).alias("word"), slot_bit(slot).alias("bits")
        )
        .unionByName(probe_df.select(*keys, "word", lit(0).alias("bits")))
        .groupBy(*keys, "word")
        .agg(bit_or("bits").alias("bits"))
        .join(probe_df.select(*keys).distinct(), list(keys), "left_semi")
    )
    running_count = F.sum(bit_count("bits")).over(
        Window.partitionBy(*keys).orderBy("word")
    )
    bitmaps = bitmaps.withColumn("slots_before", running_count - bit_count("bits"))
    count_within_word = bit_count(F.col("bits").bitwiseAND(slot_bit(slot) - 1))
    return (
        salted_lookup_join(probe_df, bitmaps, [*keys, "word"])
        .withColumn("slots_before", F.col("slots_before") + count_within_word)
        .drop("word", "bits")
    )


def find_range_gaps(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the gaps between each key's disjoint ranges."""
    next_start = lead("first_slot").over(
        Window.partitionBy(*keys).orderBy("first_slot")
    )
    gaps = ranges.withColumn("_following", next_start).filter(isnotnull("_following"))
    return gaps.select(
        *keys,
        F.col("end_slot").alias("first_slot"),
        F.col("_following").alias("end_slot"),
    )


def merge_ranges(
    df: DataFrame, keys: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Return the union of each key's ranges, ignoring empty, inverted and null-bounded ones."""
    longest_ranges = (
        df.filter(start < end)
        .groupBy(*keys, start.alias("first_slot"))
        .agg(F.max(end).alias("end_slot"))
    )
    return _merge_adjacent_ranges(longest_ranges, keys)


def sum_range_weights(
    ranges: DataFrame, keys: Sequence[str], **weights: ColumnOrName
) -> DataFrame:
    """Split each key's timeline at every range boundary and sum the active weights per segment.

    A key's final segment starts at its last boundary and has a null `end_slot`.
    """
    edges = array(
        struct(F.col("first_slot").alias("_slot"), lit(1).alias("_sign")),
        struct(F.col("end_slot").alias("_slot"), lit(-1).alias("_sign")),
    )
    deltas = (
        ranges.select("*", inline(edges))
        .groupBy(*keys, F.col("_slot").alias("first_slot"))
        .agg(
            *[
                F.sum(F.col("_sign") * as_column(col)).alias(name)
                for name, col in weights.items()
            ]
        )
    )
    window = Window.partitionBy(*keys).orderBy("first_slot")
    running_totals = {name: F.sum(name).over(window) for name in weights}
    return deltas.withColumns(
        {"end_slot": lead("first_slot").over(window), **running_totals}
    )


def _merge_adjacent_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_slot")
    max_previous_end = F.max("end_slot").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("_opens", F.col("first_slot") > max_previous_end)
        .withColumn("_range", count_if("_opens").over(window))
        .groupBy(*keys, "_range")
        .agg(
            F.min("first_slot").alias("first_slot"), F.max("end_slot").alias("end_slot")
        )
        .drop("_range")
    )
