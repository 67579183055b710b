"""Operations on frequency-weighted rows, where each row represents several identical rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.operators.ordered import over_following, running, cumulative

_COPIES_PER_ARRAY = 2**16


def repeat_rows(df: DataFrame, weight_col: str) -> DataFrame:
    """Repeat each row ``weight_col`` times, exploding in two steps to bound the array size."""
    chunk_starts = F.sequence(F.lit(1), F.col(weight_col), F.lit(_COPIES_PER_ARRAY))
    chunk = F.sequence(
        "_start", F.least(F.col("_start") + (_COPIES_PER_ARRAY - 1), weight_col)
    )
    return (
        df.filter(F.col(weight_col) > 0)
        .withColumn("_start", F.explode(chunk_starts))
        .withColumn("_copy", F.explode(chunk))
        .drop(weight_col, "_start", "_copy")
    )


def weighted_quantiles(
    df: DataFrame, key_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the ``total`` weight and exact weighted quantiles for each key.

    Each quantile is the smallest value whose cumulative weight reaches that fraction of the total.
    ``df`` must hold each key's distinct, non-negative values with their ``weight``. Weights are
    accumulated in narrow value buckets, so the result is exact and no task sorts an entire key.
    """
    cumulative_weights = running(
        df,
        keys=[key_col],
        blocks=[F.floor(F.log2(F.col(value_col) + 1e-12) * 16)],
        order=[value_col],
        up_to=cumulative(F.sum, F.col("weight")),
        above=over_following(F.sum, F.col("weight")),
    )
    running_weight = F.col("up_to")
    total_weight = running_weight + F.coalesce("above", F.lit(0))
    return cumulative_weights.groupBy(key_col).agg(
        F.max(running_weight).alias("total"),
        *[
            F.min(
                F.when(running_weight >= fraction * total_weight, F.col(value_col))
            ).alias(name)
            for name, fraction in quantiles.items()
        ],
    )
