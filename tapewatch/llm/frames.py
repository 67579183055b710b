"""Helpers for materializing intermediate tables and joining on skewed keys."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.sources.files import ScratchFolder
from tapewatch.workspace import new_workspace, shared_folder

HOT_KEYS = 2_000
ROWS_PER_LANE = 100_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


def _written(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, cleaning up its shuffle files immediately."""
    spark = rows.sparkSession
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
    return spark.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared storage so that the result survives executor loss."""
    return _written(rows, new_workspace(rows.sparkSession, "table"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``stored`` whose tables are deleted when the context exits."""
    folder = ScratchFolder(spark, shared_folder(spark), "scratch-")
    table_ids = count()
    try:
        yield lambda rows: _written(rows, f"{folder.path}/{next(table_ids)}")
    finally:
        folder.discard()


def skew_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Inner join skewed ``rows`` to a materialized lookup with one narrow row per frequent key.

    ``count_col`` holds each key's row count. The ``HOT_KEYS`` most frequent keys use a broadcast
    join to avoid a shuffle, so no shuffled key holds more than ``1 / HOT_KEYS`` of the rows.
    """
    keys = list(keys)
    hot_keys = F.broadcast(table.orderBy(F.desc(count_col), *keys).limit(HOT_KEYS))
    return rows.join(hot_keys, keys).unionByName(
        rows.join(hot_keys, keys, "left_anti").join(table, keys)
    )


def salted_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], salt: str
) -> DataFrame:
    """Run a salted inner join, for when ``right`` may have too many rows per key to broadcast.

    For each hot key, ``rows`` is split into buckets by hashing the ``salt`` column, and the
    matching rows of ``right`` are replicated to every bucket. ``rows`` is scanned twice.
    """
    keys = list(keys)
    n_buckets = F.coalesce("lanes", F.lit(1))
    bucket_counts = rows.groupBy(keys).agg(
        F.ceil(F.count("*") / ROWS_PER_LANE).alias("lanes")
    )
    hot_keys = F.broadcast(
        stored(
            bucket_counts.filter(n_buckets > 1).orderBy(F.desc("lanes")).limit(HOT_KEYS)
        )
    )
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "lane", F.pmod(F.xxhash64(salt), n_buckets)
    )
    replicated = right.join(hot_keys, keys, "left").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted.join(replicated, [*keys, "lane"]).drop("lane", "lanes")
