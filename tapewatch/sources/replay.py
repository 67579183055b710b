"""Replay a stored log in batches so that a long backfill runs incrementally."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.sources.files import ScratchFolder, exists
from tapewatch.sources.tables import append_once
from tapewatch.workspace import shared_folder


def split_by_offset(rows: DataFrame, count: int) -> list[DataFrame]:
    """Split a log into ``count`` contiguous offset ranges of roughly equal size."""
    probabilities = [index / count for index in range(1, count)]
    boundaries = (
        rows.approxQuantile("msg_offset", probabilities, 0.1 / count)
        if probabilities
        else []
    )
    batches, remaining = [], rows
    for boundary in boundaries:
        batches.append(remaining.filter(F.col("msg_offset") <= int(boundary)))
        remaining = rows.filter(F.col("msg_offset") > int(boundary))
    return [*batches, remaining]


@contextmanager
def staged_ranges(rows: DataFrame, count: int) -> Iterator[Iterable[DataFrame]]:
    """Split a log like ``split_by_offset``, for when a full scan per range is too expensive.

    The log is staged in one folder per range, and the folders are deleted when the context exits.
    """
    if count == 1:
        yield [rows]
        return
    spark = rows.sparkSession
    folder = ScratchFolder(spark, shared_folder(spark), "ranges-")
    partitioned = rows.repartitionByRange(count, "msg_offset").withColumn(
        "range", F.spark_partition_id()
    )
    try:
        partitioned.write.partitionBy("range").parquet(folder.path)
        paths = (f"{folder.path}/range={range_id}" for range_id in range(count))
        yield (
            spark.read.schema(rows.schema).parquet(path)
            for path in paths
            if exists(spark, path)
        )
    finally:
        folder.discard()


def replay_in_batches(rows: DataFrame, target_dir: str, count: int) -> Iterator[int]:
    """Append the log to ``target_dir`` in batches, yielding the batch id after each write."""
    for batch_id, batch in enumerate(split_by_offset(rows, count)):
        append_once(batch, target_dir, f"{batch_id:06d}")
        yield batch_id
