"""Detect mid-price jumps between consecutive quotes for the same security."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.prices import is_usable_quote, mid
from tapewatch.functions.times import SECOND, to_micros
from tapewatch.operators.ordered import (
    compute_block_totals,
    has_oversized_block,
    over_preceding,
    running,
    time_blocks,
)
from tapewatch.schemas import DOUBLE, LONG, QUOTE, TEXT, TIME, columns
from tapewatch.sources.tables import append_once
from tapewatch.streaming.backlog import run_backlog_job
from tapewatch.streaming.carry import BatchStateTable
from tapewatch.streaming.job import MicroBatch, StreamJob
from tapewatch.streaming.settled import Feed, WatermarkStep, start_watermark_query

JUMP_SCHEMA = columns(
    quote_offset=LONG,
    previous_offset=LONG,
    security_id=TEXT,
    quote_time=TIME,
    previous_mid=DOUBLE,
    mid=DOUBLE,
    jump=DOUBLE,
)
_MID_SCHEMA = columns(security_id=TEXT, quote_time=TIME, msg_offset=LONG, mid=DOUBLE)
# Offsets are unique, so a skewed timestamp is split into blocks of at most 2**17 rows.
_SKEW_BITS = 17


def detect_mid_jumps(mids: DataFrame, limit: float) -> DataFrame:
    """Return relative changes larger than ``limit`` between consecutive mids per security and date."""
    blocks = time_blocks(to_micros("quote_time"))
    if has_oversized_block(compute_block_totals(mids, ["security_id"], blocks)):
        blocks.append(F.struct("quote_time", F.shiftright("msg_offset", _SKEW_BITS)))
    with_previous = running(
        mids,
        keys=["security_id"],
        blocks=blocks,
        order=["quote_time", "msg_offset"],
        previous=over_preceding(F.max, F.struct("quote_time", "msg_offset", "mid")),
    )
    is_same_date = F.col("previous.quote_time").cast("date") == F.col(
        "quote_time"
    ).cast("date")
    jump = (F.col("mid") - F.col("previous.mid")) / F.col("previous.mid")
    return with_previous.filter((F.abs(jump) > limit) & is_same_date).select(
        F.col("msg_offset").alias("quote_offset"),
        F.col("previous.msg_offset").alias("previous_offset"),
        "security_id",
        "quote_time",
        F.col("previous.mid").alias("previous_mid"),
        "mid",
        jump.alias("jump"),
    )


def start_mid_jumps(
    job: StreamJob, quotes: DataFrame, table: str, limit: float = 0.01
) -> None:
    """Detect mid-price jumps in usable quotes, in quote time order, and append them to ``table``."""
    mid_state = BatchStateTable(job, "last_mids", _MID_SCHEMA)

    def process_step(step: WatermarkStep, batch: MicroBatch) -> None:
        finalized_quotes = step.rows("quotes", step.start, step.end).drop("is_new")
        mids = finalized_quotes.unionByName(mid_state.received_by(batch))
        append_once(detect_mid_jumps(mids, limit), table, batch.part, keep_empty=False)
        latest_quote = F.max(F.struct("quote_time", "msg_offset", "mid")).alias("last")
        latest_mids = (
            mids.groupBy("security_id")
            .agg(latest_quote)
            .select("security_id", "last.*")
        )
        mid_state.hand_over(latest_mids, batch)

    usable_quotes = (
        quotes.filter(is_usable_quote())
        .withColumn("mid", mid())
        .select(*_MID_SCHEMA.fieldNames())
    )
    start_watermark_query(
        job,
        "mid_jumps",
        {"quotes": Feed(usable_quotes, "quote_time")},
        process_step,
        period=SECOND,
    )


def mid_jump_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored quotes whose mid price differs from the previous one by more than 1%."""
    return run_backlog_job(spark, data_dir, start_mid_jumps, JUMP_SCHEMA, QUOTE.table)
