"""Bucketed interval join on a key and a short time range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.times import MILLISECOND, floor_div, to_micros

# With buckets four times as wide as the range, a quarter of the right rows are shuffled twice.
_RANGES_PER_BUCKET = 4


def interval_join(
    left: DataFrame,
    right: DataFrame,
    *,
    key: str,
    left_time: str,
    right_time: str,
    before: int,
    after: int = 0,
    how: str = "inner",
) -> DataFrame:
    """Join rows on ``key`` where ``left_time - before <= right_time <= left_time + after``.

    Joining on the key alone would compare all rows of a key with each other in one task, so a time
    bucket is added to the join key. Each left row has one bucket, and each right row is replicated
    to the one or two buckets it can match. Each pair is compared at most once, and hot keys are
    distributed across tasks.

    ``how`` is ``inner`` or ``left``. Null keys and timestamps never match. Apart from the key, the
    two sides must not share a column name.
    """
    bucket_width = _RANGES_PER_BUCKET * max(before + after, MILLISECOND)
    left_micros = F.col("_left_at")
    right_micros = F.col("_right_at")

    # Left rows with a null timestamp never match, so hash them across buckets to avoid skew.
    bucketed_left = left.withColumn("_left_at", to_micros(left_time)).withColumn(
        "_left_bucket",
        F.coalesce(floor_div(left_micros, bucket_width), F.xxhash64(*left.columns)),
    )
    right_buckets = F.sequence(
        floor_div(right_micros - after, bucket_width),
        floor_div(right_micros + before, bucket_width),
    )
    bucketed_right = (
        right.filter(F.col(key).isNotNull() & F.col(right_time).isNotNull())
        .withColumnRenamed(key, "_right_key")
        .withColumn("_right_at", to_micros(right_time))
        .withColumn("_right_bucket", F.explode(right_buckets))
    )

    in_range = right_micros.between(left_micros - before, left_micros + after)
    same_bucket = (F.col(key) == F.col("_right_key")) & (
        F.col("_left_bucket") == F.col("_right_bucket")
    )
    return bucketed_left.join(bucketed_right, same_bucket & in_range, how).drop(
        "_left_at", "_left_bucket", "_right_key", "_right_at", "_right_bucket"
    )
