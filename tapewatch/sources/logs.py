"""Message logs backed by a Kafka topic or a folder of Parquet files."""

import math
import re
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tapewatch.functions.times import from_micros, to_micros, now
from tapewatch.schemas import MESSAGE_SCHEMA
from tapewatch.sources import files
from tapewatch.sources.replay import staged_ranges
from tapewatch.sources.tables import append_once

_MAX_WRITERS = 2**14


class MessageLog(Protocol):
    """Interface for a partitioned, append-only message log.

    ``options`` are passed to Spark's connector, for example for rate limits or authentication.

    ``msg_offset`` interleaves up to ``partitions`` partitions as
    ``offset * partitions + partition``, so it reflects arrival order only within a partition.
    """

    options: dict[str, str]
    partitions: int

    def read(
        self, spark: SparkSession, schema: StructType = MESSAGE_SCHEMA
    ) -> DataFrame:
        """Read the log's current contents as a batch."""

    def stream(
        self, spark: SparkSession, schema: StructType, offset_path: str | None
    ) -> DataFrame:
        """Read the log as a stream, by default from the earliest offset.

        With ``offset_path``, start after the latest offset at the time the stream was first opened.
        The log may persist that offset at this path for later runs.
        """

    def append(self, messages: DataFrame, part: str) -> None:
        """Add one micro-batch of ``msg_key`` and ``payload`` rows, named ``part``."""

    def publish(self, messages: DataFrame, part: str) -> None:
        """Publish complete messages from another log, preserving ``msg_offset`` order per key."""


def partition_no(partitions: int, offset_col: str = "msg_offset") -> Column:
    """Extract the partition number from a ``MessageLog`` offset."""
    return F.pmod(offset_col, F.lit(partitions)).cast("int").alias("partition_no")


@dataclass
class FolderLog:
    """A message log backed by a Parquet file or a single-writer folder of Parquet files."""

    path: str
    options: dict[str, str] = field(default_factory=dict)
    partitions: int = 1
    _last_offset: int | None = field(
        default=None, init=False, repr=False, compare=False
    )

    def read(
        self, spark: SparkSession, schema: StructType = MESSAGE_SCHEMA
    ) -> DataFrame:
        return self._open(spark, spark.read, schema)

    def stream(
        self, spark: SparkSession, schema: StructType, offset_path: str | None
    ) -> DataFrame:
        messages = self._open(spark, spark.readStream, schema)
        log_end = offset_path and files.get_or_create_json(
            spark, offset_path, lambda: self._end(spark, schema)
        )
        if not log_end:
            return messages
        arrived_at = F.col("arrived_at")
        last_arrival = from_micros(F.lit(log_end["arrival"]))
        offset_tiebreak = (arrived_at == last_arrival) & (
            F.col("msg_offset") > log_end["msg_offset"]
        )
        return messages.filter((arrived_at > last_arrival) | offset_tiebreak)

    def append(self, messages: DataFrame, part: str) -> None:
        if self._last_offset is None:
            self._last_offset = _get_max_offset(self.read(messages.sparkSession), 0)
        # Interleave per-task row indexes so tasks assign unique offsets without coordination.
        partition_id = F.spark_partition_id()
        row_index = F.monotonically_increasing_id() - F.shiftleft(
            partition_id.cast("long"), 33
        )
        offset = row_index * _MAX_WRITERS + partition_id + (self._last_offset + 1)
        with_metadata = messages.coalesce(_MAX_WRITERS).withColumns(
            {"msg_offset": offset, "arrived_at": from_micros(F.lit(now()))}
        )
        records = with_metadata.select(*MESSAGE_SCHEMA.fieldNames())
        stored = append_once(records, self.path, part, keep_empty=False)
        self._last_offset = _get_max_offset(stored, self._last_offset)

    def publish(self, messages: DataFrame, part: str) -> None:
        # Range-partition the files by offset so a hot key is spread across all tasks.
        append_once(
            messages.select(*MESSAGE_SCHEMA.fieldNames()).orderBy("msg_offset"),
            self.path,
            part,
        )

    def _open(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        schema: StructType,
    ) -> DataFrame:
        path = self.path
        if files.is_file(spark, path):
            # The streaming file source accepts a single file only as a glob pattern.
            path = f"{path[:-1]}[{path[-1]}]"
        elif not files.exists(spark, path):
            files.make_folder(spark, path)
        return (
            reader.schema(schema)
            .options(recursiveFileLookup=True, **self.options)
            .parquet(path)
        )

    def _end(self, spark: SparkSession, schema: StructType) -> dict | None:
        position = F.struct(to_micros("arrived_at").alias("arrival"), "msg_offset")
        (last_position,) = self.read(spark, schema).agg(F.max(position)).first()
        return last_position and last_position.asDict()


def _get_max_offset(messages: DataFrame, lower_bound: int) -> int:
    return messages.agg(F.greatest(F.max("msg_offset"), F.lit(lower_bound))).first()[0]


@dataclass(frozen=True)
class KafkaLog:
    """A message log backed by a Kafka topic.

    Requires Spark's Kafka connector. Writes are at-least-once, so retries can produce duplicates.
    """

    servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)
    partitions: int = 1024
    rows_per_wave: int = 50_000_000
    connector: str = "kafka"

    def read(
        self, spark: SparkSession, schema: StructType = MESSAGE_SCHEMA
    ) -> DataFrame:
        return self._open(spark.read, schema, "earliest")

    def stream(
        self, spark: SparkSession, schema: StructType, offset_path: str | None
    ) -> DataFrame:
        # The connector itself checkpoints the offsets that "latest" resolves to.
        return self._open(
            spark.readStream, schema, "latest" if offset_path else "earliest"
        )

    def _open(
        self,
        reader: DataFrameReader | DataStreamReader,
        schema: StructType,
        starting_offsets: str,
    ) -> DataFrame:
        reader = reader.format(self.connector).options(**self._connection())
        records = reader.options(
            subscribe=self.topic, startingOffsets=starting_offsets
        ).load()
        partition = F.when(
            F.col("partition") < self.partitions, F.col("partition")
        ).otherwise(
            F.raise_error(f"{self.topic} has more than {self.partitions} partitions")
        )
        messages = records.select(
            (F.col("offset") * self.partitions + partition).alias("msg_offset"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("payload"),
            from_micros(F.unix_micros("timestamp")).alias("arrived_at"),
        )
        return messages.select(*schema.fieldNames())

    def append(self, messages: DataFrame, part: str) -> None:
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("payload").alias("value")
        )
        writer = records.write.format(self.connector).options(**self._connection())
        writer.option("topic", self.topic).mode("append").save()

    def publish(self, messages: DataFrame, part: str) -> None:
        # Per-key ordering requires one producer per key at a time. Batching by offset range bounds
        # how much the task with the hottest key has to sort and send.
        num_batches = max(math.ceil(messages.count() / self.rows_per_wave), 1)
        partition_key = F.coalesce("msg_key", F.col("msg_offset").cast("string"))
        with staged_ranges(messages, num_batches) as batches:
            for batch in batches:
                self.append(
                    batch.repartition(partition_key).sortWithinPartitions("msg_offset"),
                    part,
                )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def open_log(address: str) -> MessageLog:
    """Open the log at ``kafka://host:port[,host:port]/topic`` or at a file system path.

    Either form accepts a ``?option=value&...`` suffix. For a folder that mirrors a topic, the
    ``partitions`` option gives the number of partitions its offsets interleave.
    """
    location, _, query_string = address.partition("?")
    options = dict(parse_qsl(query_string, strict_parsing=True))
    if not location.startswith("kafka://"):
        partitions = int(options.pop("partitions", 1))
        return FolderLog(location, options, partitions)
    match = re.fullmatch(r"kafka://([^/]+)/([^/]+)", location)
    if not match:
        raise ValueError(f"expected kafka://host:port/topic, got {location}")
    return KafkaLog(*match.groups(), options)
