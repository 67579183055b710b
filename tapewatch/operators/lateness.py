"""Measure each log row's event-time lateness relative to the rows that arrived before it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.times import to_micros
from tapewatch.operators.ordered import offset_blocks, over_preceding, running
from tapewatch.schemas import RecordType


def with_lateness(rows: DataFrame, time_column: str) -> DataFrame:
    """Add ``lateness``: microseconds behind the latest timestamp at a lower offset, or 0 if not late."""
    with_running_max = running(
        rows,
        blocks=offset_blocks("msg_offset"),
        order=["msg_offset"],
        newest_earlier=over_preceding(F.max, F.col(time_column)),
    )
    lateness = F.greatest(
        to_micros("newest_earlier") - to_micros(time_column), F.lit(0)
    )
    return with_running_max.withColumn("lateness", lateness).drop("newest_earlier")


def filter_on_time(
    rows: DataFrame, record_type: RecordType, tolerance: int
) -> DataFrame:
    """Keep rows that are at most ``tolerance`` late. Rows with a null timestamp are never late."""
    rows_with_lateness = with_lateness(rows, record_type.time_column)
    return rows_with_lateness.filter(F.col("lateness") <= tolerance).select(
        "msg_offset", *record_type.fields
    )
