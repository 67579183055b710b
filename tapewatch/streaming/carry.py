"""State for ``foreachBatch`` jobs that need multiple shuffles per batch to handle key skew."""

from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tapewatch.sources import files
from tapewatch.sources.tables import empty_dataframe
from tapewatch.streaming.job import MicroBatch, StreamJob


class BatchStateTable:
    """A state table versioned by micro-batch and stored in the job's directory.

    A replayed micro-batch reads the same state as its first attempt.
    """

    def __init__(self, job: StreamJob, name: str, schema: StructType) -> None:
        self._spark = job.spark
        self._folder = f"{job.folder}/carry/{name}"
        self._schema = schema
        self._written: deque[files.ScratchFolder] = deque()

    def received_by(self, batch: MicroBatch) -> DataFrame:
        """Return the latest state saved before ``batch``, or an empty DataFrame if none exists."""
        names = files.list_folder(self._spark, self._folder)
        prior_versions = [
            int(name) for name in names if name.isdigit() and int(name) < batch.number
        ]
        return (
            self._read(max(prior_versions))
            if prior_versions
            else empty_dataframe(self._spark, self._schema)
        )

    def hand_over(self, state: DataFrame, batch: MicroBatch) -> DataFrame:
        """Save ``state`` for the next micro-batch and return the stored version."""
        target_path = f"{self._folder}/{batch.number}"
        if not files.exists(self._spark, target_path):
            version_dir = files.ScratchFolder(self._spark, self._folder, "_draft-")
            state.select(*self._schema.fieldNames()).write.parquet(version_dir.path)
            version_dir.publish_as(target_path)
            self._written.append(version_dir)
        while len(self._written) > 2:
            self._written.popleft().discard()
        return self._read(batch.number)

    def _read(self, version: int) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            f"{self._folder}/{version}"
        )
