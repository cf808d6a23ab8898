"""Set operations that match columns by name."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def except_distinct(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` that are not in `other_df`, using null-safe equality.

    `DataFrame.subtract` joins before deduplicating, which sends every duplicate of a row to the
    same task. Here, partial aggregation removes duplicates before the only shuffle.
    """
    tagged_df = df.withColumn("_other", lit(False)).unionByName(
        other_df.withColumn("_other", lit(True))
    )
    distinct_df = tagged_df.groupBy(*df.columns).agg(bool_or("_other").alias("_other"))
    return distinct_df.filter(~col("_other")).drop("_other")
