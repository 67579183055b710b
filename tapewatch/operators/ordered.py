"""Running aggregates and row numbers over sequences too long for one task.

A plain window sends a whole key, or a whole table, to one task. Here the sequence is split into
consecutive blocks that are scanned in parallel, and only per-block totals propagate between blocks.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.times import SECOND, floor_div
from tapewatch.workspace import materialize

# The time span of one security's rows sorted by a single task, and the row limit for such a block.
TIME_BLOCK = 30 * SECOND
MAX_BLOCK_ROWS = 1_000_000
OFFSET_BLOCK_BITS = 22


class ScanAggregate(NamedTuple):
    """An aggregate that can also merge its own partial results, such as sum, min or max."""

    aggregate: Callable[[str], Column]
    value: Column
    backwards: bool = False
    inclusive: bool = False


def over_preceding(aggregate: Callable[[str], Column], value: Column) -> ScanAggregate:
    """Aggregate over all preceding rows. The result is null for the first row."""
    return ScanAggregate(aggregate, value)


def over_following(aggregate: Callable[[str], Column], value: Column) -> ScanAggregate:
    """Aggregate over all following rows. The result is null for the last row."""
    return ScanAggregate(aggregate, value, backwards=True)


def cumulative(aggregate: Callable[[str], Column], value: Column) -> ScanAggregate:
    """Aggregate over all preceding rows and the current row."""
    return ScanAggregate(aggregate, value, inclusive=True)


def time_blocks(instant: Column, length: int = TIME_BLOCK) -> list[Column]:
    """Return block keys for a sort order that starts with a timestamp in microseconds.

    The number of blocks is bounded by the time range covered.
    """
    return [floor_div(instant, length)]


def offset_blocks(offset_column: str) -> list[Column]:
    """Return block keys for ordering by a unique 64-bit integer.

    Each level has at most 2**22 members per group.
    """
    return [
        F.shiftright(offset_column, 2 * OFFSET_BLOCK_BITS),
        F.shiftright(offset_column, OFFSET_BLOCK_BITS),
    ]


def compute_block_totals(
    rows: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[Column],
    **aggregates: ScanAggregate,
) -> DataFrame:
    """Return one row per key and block, with its row count and the total of each aggregate."""
    prepared, levels = _add_scan_columns(rows, blocks, aggregates)
    return _aggregate_totals(prepared, [*reversed(levels), *keys], aggregates)


def has_oversized_block(totals: DataFrame) -> bool:
    """Check whether any block is too large for one task, due to a traffic burst or duplicates."""
    (max_size,) = totals.agg(F.max("_size")).first()
    return (max_size or 0) > MAX_BLOCK_ROWS


def running(
    rows: DataFrame,
    *,
    keys: Sequence[str] = (),
    blocks: Sequence[Column],
    order: Sequence[str],
    totals: DataFrame | None = None,
    **aggregates: ScanAggregate,
) -> DataFrame:
    """Add one column per aggregate, like a window partitioned by ``keys`` and sorted by ``order``.

    ``blocks`` go from coarse to fine and must be non-decreasing along ``order``. The input is read
    once for the scan and once for the block totals, unless the result of ``compute_block_totals``
    is passed as ``totals``.
    """
    prepared, levels = _add_scan_columns(rows, blocks, aggregates)
    return _scan_blocks(
        prepared, list(keys), levels, list(order), aggregates, totals
    ).drop(*levels)


def _add_scan_columns(
    rows: DataFrame, blocks: Sequence[Column], aggregates: dict[str, ScanAggregate]
) -> tuple[DataFrame, list[str]]:
    levels = {f"_block_{depth}": block for depth, block in enumerate(blocks)}
    values = {name: spec.value for name, spec in aggregates.items()}
    return rows.withColumns(levels | values), list(levels)


def _aggregate_totals(
    rows: DataFrame, group: list[str], aggregates: dict[str, ScanAggregate]
) -> DataFrame:
    agg_columns = [
        spec.aggregate(name).alias(name) for name, spec in aggregates.items()
    ]
    return rows.groupBy(*group).agg(F.count("*").alias("_size"), *agg_columns)


def _scan_blocks(
    rows: DataFrame,
    keys: list[str],
    levels: list[str],
    order: list[str],
    aggregates: dict[str, ScanAggregate],
    totals: DataFrame | None = None,
) -> DataFrame:
    """Scan each block, seeded with one extra row that aggregates all earlier blocks in scan order."""
    group = [*reversed(levels), *keys]
    scan_input = rows.withColumn("_own", F.lit(True))
    if levels:
        totals = (
            _aggregate_totals(rows, group, aggregates) if totals is None else totals
        )
        exclusive_aggregates = {
            name: spec._replace(inclusive=False) for name, spec in aggregates.items()
        }
        seed_rows = _scan_blocks(
            totals.drop("_size"), keys, levels[:-1], levels[-1:], exclusive_aggregates
        )
        scan_input = scan_input.unionByName(
            seed_rows.withColumn("_own", F.lit(False)), allowMissingColumns=True
        )

    def aggregate_over_window(name: str, spec: ScanAggregate) -> Column:
        direction = F.desc if spec.backwards else F.asc
        window = Window.partitionBy(*group).orderBy("_own", *map(direction, order))
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if spec.inclusive else -1
        )
        return spec.aggregate(name).over(frame)

    results = {
        name: aggregate_over_window(name, spec) for name, spec in aggregates.items()
    }
    return scan_input.withColumns(results).filter("_own").drop("_own")


def assign_row_numbers(
    rows: DataFrame, order: Sequence[str], name: str
) -> tuple[DataFrame, int]:
    """Assign consecutive row numbers from 1 in ``order``, and return the rows and their count.

    Range partitioning balances the sort, with the source partition id as a tiebreaker to spread
    identical rows. Range boundaries are sampled, so the sorted rows are checkpointed before the
    rows in each partition are counted. Only one count per partition is collected to the driver.
    """
    sorted_rows = materialize(
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .drop("_origin")
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_rows.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    total = 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = total + 1 - first_id
        total += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        F.col("_range")
    ]
    return (
        sorted_rows.withColumn(name, F.col("_id") + offset).drop("_range", "_id"),
        total,
    )
