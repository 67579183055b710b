"""Staging table for streamed rows, partitioned by micro-batch and event-time hour."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapewatch.functions.times import HOUR, floor_div
from tapewatch.schemas import LONG, columns
from tapewatch.sources.files import ScratchFolder
from tapewatch.sources.tables import empty_dataframe


class StagedBatch(NamedTuple):
    """Metadata for a staged micro-batch. ``is_new`` is true until its rows are first emitted."""

    name: str
    oldest: int | None
    newest: int | None
    rows: int
    has_untimed: bool
    is_new: bool = True

    def reaches(self, start: int, end: int) -> bool:
        return self.oldest is not None and max(start, self.oldest) < min(
            end, self.newest + 1
        )


class StagingTable:
    """Stores rows of ``schema``, whose ``instant`` column is the event time in microseconds."""

    def __init__(self, spark: SparkSession, base_path: str, schema: StructType) -> None:
        self._spark, self._folder = spark, base_path
        self._schema = StructType([*schema, *columns(hour=LONG)])
        self._written: dict[str, ScratchFolder] = {}

    def add(self, df: DataFrame) -> str:
        """Write a micro-batch to a new partition and return the partition name."""
        folder = ScratchFolder(self._spark, self._folder, "part=p")
        name = folder.path.rpartition("/")[2]
        with_hour_df = df.withColumn("hour", floor_div(F.col("instant"), HOUR))
        with_hour_df.write.partitionBy("hour").parquet(folder.path)
        self._written[name] = folder
        return name

    def read(self, names: Iterable[str]) -> DataFrame:
        paths = [f"{self._folder}/{name}" for name in names]
        reader = self._spark.read.schema(self._schema).option("basePath", self._folder)
        return (
            reader.parquet(*paths).drop("part")
            if paths
            else empty_dataframe(self._spark, self._schema)
        )

    def between(
        self, batches: Sequence[StagedBatch], start: int, end: int
    ) -> DataFrame:
        """Return rows with an event time in ``[start, end)``, adding an ``is_new`` column."""
        names_by_is_new: dict[bool, list[str]] = {}
        for batch in batches:
            if batch.reaches(start, end):
                names_by_is_new.setdefault(batch.is_new, []).append(batch.name)
        flagged_dfs = [
            self.read(names_by_is_new.get(is_new, [])).withColumn(
                "is_new", F.lit(is_new)
            )
            for is_new in names_by_is_new or [True]
        ]
        partition_filter = F.col("hour").between(start // HOUR, end // HOUR)
        time_filter = F.col("instant").between(start, end - 1)
        return reduce(DataFrame.union, flagged_dfs).filter(
            partition_filter & time_filter
        )

    def untimed(self, batches: Sequence[StagedBatch]) -> DataFrame:
        return self.read(batch.name for batch in batches).filter(F.col("hour").isNull())

    def release_all_but(self, batches: Sequence[StagedBatch]) -> None:
        """Delete the partitions written by this run, except those of ``batches``."""
        for name in self._written.keys() - {batch.name for batch in batches}:
            self._written.pop(name).discard()
