"""Reader groups on the alert log: committed offsets, lag, and paginated reads."""

import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.functions.times import floor_div, from_micros, now
from tapewatch.operators.decoding import decode
from tapewatch.operators.ordered import (
    OFFSET_BLOCK_BITS,
    ScanAggregate,
    assign_row_numbers,
    over_preceding,
    over_following,
    running,
)
from tapewatch.operators.triage import PAGE_SIZE
from tapewatch.schemas import ALERT, COMMIT_SCHEMA
from tapewatch.sources.logs import partition_no
from tapewatch.sources.tables import append_once, load, read_output
from tapewatch.workspace import broadcast_if_small, materialize, new_workspace


def positions(commits: DataFrame) -> DataFrame:
    """Return each group's latest committed ``last_offset``, even if it rewinds or is null."""
    latest_offset = F.max_by("last_offset", "commit_id").alias("last_offset")
    return commits.groupBy("reader_group").agg(latest_offset)


def _block(offset_col: str) -> Column:
    """Return an offset's block index. A null offset (nothing read) sorts before all blocks."""
    return F.coalesce(
        F.shiftright(offset_col, OFFSET_BLOCK_BITS), F.lit(-(2**62))
    ).alias("block")


def _accumulate_block_totals(
    blocks: DataFrame, groups: DataFrame, **aggregates: ScanAggregate
) -> DataFrame:
    """Compute running aggregates over block totals, ordering each group after its own block."""
    return running(
        blocks.unionByName(groups, allowMissingColumns=True),
        blocks=[F.shiftright("block", OFFSET_BLOCK_BITS)],
        order=["block", "reader_group"],
        **aggregates,
    )


def _get_unread_in_blocks(messages: DataFrame, group_blocks: DataFrame) -> DataFrame:
    """Return each group's unread messages in the blocks listed for it in ``group_blocks``."""
    last_offset = F.col("last_offset")
    return (
        messages.withColumn("block", _block("msg_offset"))
        .join(broadcast_if_small(group_blocks), "block")
        .filter(last_offset.isNull() | (F.col("msg_offset") > last_offset))
    )


def compute_reader_lag(
    messages: DataFrame, commits: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Compute each group's unread count, oldest unread arrival time and pages needed to catch up.

    Each group is joined only to the messages in its own block; later blocks are pre-aggregated.
    """
    groups = positions(commits).withColumn("block", _block("last_offset"))
    lag_aggregates = F.count("*").alias("unread"), F.min("arrived_at").alias("oldest")
    later_blocks_lag = _accumulate_block_totals(
        messages.groupBy(_block("msg_offset")).agg(*lag_aggregates),
        groups,
        unread=over_following(F.sum, F.col("unread")),
        oldest=over_following(F.min, F.col("oldest")),
    )
    current_block_lag = (
        _get_unread_in_blocks(messages, groups)
        .groupBy("reader_group", "last_offset")
        .agg(*lag_aggregates)
    )
    unread_count = F.coalesce(F.sum("unread"), F.lit(0))
    return (
        later_blocks_lag.filter(F.col("reader_group").isNotNull())
        .drop("block")
        .unionByName(current_block_lag)
        .groupBy("reader_group", "last_offset")
        .agg(
            unread_count.alias("unread_messages"),
            F.min("oldest").alias("oldest_unread_at"),
            floor_div(unread_count + page_size - 1, page_size).alias("pages_needed"),
        )
    )


def reader_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reader group's lag on the raw alert log."""
    return compute_reader_lag(
        load(spark, data_dir, ALERT.raw_table), load(spark, data_dir, "reader_commits")
    )


def _get_unread_candidates(
    messages: DataFrame, commits: DataFrame, size_agg: Column, lookahead: int
) -> DataFrame:
    """Return each group's unread messages in its block and blocks starting within ``lookahead``.

    ``size_agg`` is the aggregate that measures a block. Blocks are selected from their totals, so
    the log itself is filtered but never shuffled.
    """
    groups = positions(commits).withColumn("block", _block("last_offset"))
    block_sizes = messages.groupBy(_block("msg_offset")).agg(size_agg.alias("size"))
    ranked = materialize(
        _accumulate_block_totals(
            block_sizes, groups, rank=over_preceding(F.sum, F.col("size"))
        )
    )
    rank = F.coalesce("rank", F.lit(0))
    is_group = F.col("reader_group").isNotNull()
    lookahead_ranks = F.explode(F.sequence(rank, rank + lookahead - 1)).alias("rank")
    following_blocks = (
        ranked.filter(is_group)
        .select("reader_group", "last_offset", lookahead_ranks)
        .join(ranked.filter(~is_group).select("block", rank.alias("rank")), "rank")
        .drop("rank")
    )
    return _get_unread_in_blocks(messages, groups.unionByName(following_blocks))


def get_next_pages(
    messages: DataFrame, commits: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return up to ``page_size`` of the oldest unread messages for each group."""
    row_number = F.row_number().over(
        Window.partitionBy("reader_group").orderBy("msg_offset")
    )
    return (
        _get_unread_candidates(messages, commits, F.count("*"), page_size)
        .select("reader_group", row_number.alias("page_place"), *messages.columns)
        .filter(F.col("page_place") <= page_size)
    )


def get_unread_messages(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return all unread messages for each group."""
    num_blocks = messages.select(_block("msg_offset")).distinct().count()
    unread = _get_unread_candidates(messages, commits, F.lit(1), num_blocks)
    return unread.select("reader_group", *messages.columns)


def next_alert_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reader group's 50 oldest unread messages from the raw alert log."""
    commits = load(spark, data_dir, "reader_commits")
    return get_next_pages(load(spark, data_dir, ALERT.raw_table), commits).drop(
        "arrived_at"
    )


def _commit(offsets: DataFrame, commits_table: str, last_id: int) -> DataFrame:
    """Commit offsets atomically. Each commit id is ``last_id`` plus a unique 1-based ``number``."""
    commit_id = F.col("number").cast("long") + last_id
    commits = offsets.withColumns(
        {"commit_id": commit_id, "committed_at": from_micros(F.lit(now()))}
    )
    return append_once(
        commits.select(*COMMIT_SCHEMA.fieldNames()),
        commits_table,
        f"commit-{last_id + 1}",
    )


def _select_inbox_columns(decoded: DataFrame, *leading_cols: Column | str) -> DataFrame:
    return decoded.select(
        *leading_cols, F.col("reason").isNull().alias("readable"), *ALERT.fields
    )


@dataclass(frozen=True)
class AlertLogReader:
    """An alert log reader for one ``group``, tracking an offset for each of ``partitions``.

    Offsets are stored in the ``commits`` table, and consumed messages in the group's own ``inbox``.
    """

    group: str
    commits: str
    inbox: str
    partitions: int = 1

    @contextmanager
    def reading(
        self, messages: DataFrame, page_size: int | None = None
    ) -> Iterator[tuple[DataFrame, str]]:
        """Yield the oldest unread messages, decoded, and a name for the batch.

        Offsets are committed when the context exits normally, so an interrupted batch is
        redelivered under the same name. An empty batch writes nothing.
        """
        commits = read_output(messages.sparkSession, self.commits, COMMIT_SCHEMA)
        group_commit_id = F.when(
            F.col("reader_group") == self.group, F.col("commit_id")
        )
        last_id, last_group_commit_id, last_reset_id = commits.agg(
            F.max("commit_id"),
            F.max(group_commit_id),
            F.max(F.when(F.isnull("last_offset"), group_commit_id)),
        ).first()
        valid_commits = commits.filter(
            group_commit_id.isNotNull()
            if last_reset_id is None
            else group_commit_id > last_reset_id
        )
        unread = messages.filter(self._beyond(valid_commits))
        part = (
            f"{zlib.crc32(self.group.encode()):08x}-after-commit-{last_group_commit_id}"
        )
        if unread.isEmpty():
            yield decode(unread, ALERT).limit(0), part
            return
        page = (
            unread
            if page_size is None
            else unread.orderBy("msg_offset").limit(page_size)
        )
        stored = append_once(decode(page, ALERT), self.inbox, part)
        yield stored, part
        end_offsets = stored.groupBy(partition_no(self.partitions)).agg(
            (F.col("partition_no") + 1).alias("number"),
            F.lit(self.group).alias("reader_group"),
            F.max("msg_offset").alias("last_offset"),
        )
        _commit(end_offsets, self.commits, last_id or 0)

    def read(self, messages: DataFrame, page_size: int | None = None) -> DataFrame:
        """Read and commit one page, or all unread messages. Malformed messages are included."""
        with self.reading(messages, page_size) as (decoded, _):
            return _select_inbox_columns(decoded, "msg_offset")

    def _beyond(self, commits: DataFrame) -> Column:
        """Build a predicate for messages after their partition's latest committed offset."""
        by_partition = commits.groupBy(partition_no(self.partitions, "last_offset"))
        offset_by_partition = dict(
            by_partition.agg(F.max_by("last_offset", "commit_id")).collect()
        )
        offsets = F.array(
            *[
                F.lit(offset_by_partition.get(n)).cast("long")
                for n in range(self.partitions)
            ]
        )
        committed_offset = (
            offsets[0]
            if self.partitions == 1
            else offsets[partition_no(self.partitions)]
        )
        return committed_offset.isNull() | (F.col("msg_offset") > committed_offset)


def read_pages(
    messages: DataFrame,
    commits_table: str,
    inbox: str,
    page_size: int | None = PAGE_SIZE,
) -> DataFrame:
    """Read and commit one page, or all unread messages, per group from a single-partition log.

    Returns the rows read, each with its group's ``committed_offset``.
    """
    commits = read_output(messages.sparkSession, commits_table, COMMIT_SCHEMA)
    last_id = commits.agg(F.max("commit_id")).first()[0] or 0
    pages = (
        get_next_pages(messages, commits, page_size)
        if page_size
        else get_unread_messages(messages, commits)
    )
    stored = append_once(
        decode(pages, ALERT, keep=["reader_group"]), inbox, f"after-commit-{last_id}"
    )
    end_offsets = stored.groupBy("reader_group").agg(
        F.max("msg_offset").alias("last_offset")
    )
    end_offsets, num_groups = assign_row_numbers(
        end_offsets, ["reader_group"], "number"
    )
    committed = (
        _commit(end_offsets, commits_table, last_id) if num_groups else end_offsets
    )
    consumed = stored.join(broadcast_if_small(committed), "reader_group")
    return _select_inbox_columns(
        consumed,
        "reader_group",
        "msg_offset",
        F.col("last_offset").alias("committed_offset"),
    )


def create_reader_copy(
    spark: SparkSession, data_dir: str, group: str = "triage"
) -> AlertLogReader:
    """Create a reader that commits to its own copy of the stored commits table."""
    workspace = new_workspace(spark, "reader")
    append_once(
        load(spark, data_dir, "reader_commits"), f"{workspace}/commits", "opening"
    )
    return AlertLogReader(group, f"{workspace}/commits", f"{workspace}/inbox")


def read_new_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``triage`` group's unread alerts, committing to a copy of the commits table."""
    return create_reader_copy(spark, data_dir).read(
        load(spark, data_dir, ALERT.raw_table)
    )


def read_and_commit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read two 50-message pages and then the remainder for each group, returning all rows read."""
    messages = load(spark, data_dir, ALERT.raw_table)
    reader = create_reader_copy(spark, data_dir)
    batches = [
        read_pages(messages, reader.commits, reader.inbox, size).withColumn(
            "read_no", F.lit(read_no)
        )
        for read_no, size in enumerate([PAGE_SIZE, PAGE_SIZE, None], 1)
    ]
    return reduce(DataFrame.union, batches).select(
        "reader_group",
        "msg_offset",
        "read_no",
        "committed_offset",
        "readable",
        *ALERT.fields,
    )
