"""Deterministic, reproducible sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridtally.functions.draws import HASH_RANGE, seeded_hash
from gridtally.functions.values import ColumnOrName
from gridtally.scratch import materialize

# The first attempt oversamples by this factor, and each retry multiplies the fraction by it again.
_OVERSAMPLING_MARGIN = 16


def sample_exactly(
    df: DataFrame,
    size: int,
    keys: Sequence[ColumnOrName],
    seed: int,
    row_estimate: int = 0,
) -> DataFrame:
    """Return up to `size` rows with the smallest seeded hash (`draw`) of their unique keys.

    An approximate `row_estimate` sets a hash threshold for prefiltering. The filter is pushed down
    to the scan, ahead of any aggregation by the keys, and is relaxed if too few rows pass. The
    estimate does not affect the result.
    """
    hashed_df = df.withColumn("draw", seeded_hash(seed, *keys))
    fraction = _OVERSAMPLING_MARGIN * size / max(row_estimate, 1)
    while fraction < 1 / _OVERSAMPLING_MARGIN:
        candidates = materialize(hashed_df.filter(col("draw") < fraction * HASH_RANGE))
        if candidates.count() >= size:
            hashed_df = candidates
            break
        fraction *= _OVERSAMPLING_MARGIN
    return hashed_df.orderBy("draw", *keys).limit(size)
