"""Skew-tolerant joins between rows and their group aggregates or annotations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
)

from gridtally.llm.batches import unique_column_name
from gridtally.scratch import materialize_lookup

_SALT_BUCKETS = 64


def find_duplicate_groups(
    df: DataFrame, key: str, id_column: str, **aggs: Column
) -> DataFrame:
    """Return rows with a duplicate key, adding `group_size` and the group aggregates in `aggs`.

    Partial aggregation runs before the shuffle. The join back is salted by `id_column`: each group
    tracks its rows' salts in a bitmask, and its aggregates are replicated only to those salts.
    Adaptive query execution splits any remaining skewed partitions. Null-key rows are dropped.
    """
    salted_df = df.withColumn("salt", pmod(F.hash(id_column), lit(_SALT_BUCKETS)))
    groups_df = salted_df.groupBy(key).agg(
        count("*").alias("group_size"),
        bit_or(expr("shiftleft(1L, salt)")).alias("salts"),
        *[agg_expr.alias(name) for name, agg_expr in aggs.items()],
    )
    salted_groups_df = (
        groups_df.filter(col("group_size") > 1)
        .withColumn("salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1))))
        .filter(bit_get("salts", "salt") == 1)
    )
    return salted_df.join(salted_groups_df, [key, "salt"]).drop("salt", "salts")


def join_annotations(
    df: DataFrame, annotations_df: DataFrame, keys: Mapping[str, Column]
) -> tuple[DataFrame, str]:
    """Left join narrow annotations onto a wide DataFrame as a nullable struct column.

    `keys` maps each join key in `annotations_df` to the matching expression over `df`; the join is
    null-safe. Annotations are materialized first and broadcast only if small, which avoids
    shuffling the text columns. Returns the joined DataFrame and the name of the struct column.
    """
    struct_column = unique_column_name(df, "finding")
    temp_keys = {key: unique_column_name(df, f"own_{key}") for key in keys}
    lookup_df = materialize_lookup(annotations_df).select(
        struct(*annotations_df.columns).alias(struct_column)
    )
    # Precompute the join keys as columns so that text used only for hashing is not shuffled.
    keyed_df = df.withColumns(
        {temp_keys[key]: key_expr for key, key_expr in keys.items()}
    )
    conditions = [
        col(temp_keys[key]).eqNullSafe(col(struct_column)[key]) for key in keys
    ]
    return (
        keyed_df.join(lookup_df, conditions, "left").drop(*temp_keys.values()),
        struct_column,
    )
