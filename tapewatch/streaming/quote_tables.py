"""Maintain tables with one row per security by upserting from the quote stream."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapewatch.functions.prices import is_usable_quote
from tapewatch.schemas import LONG, PRICE, QUOTE, TEXT, TIME, columns
from tapewatch.sources.logs import FolderLog
from tapewatch.sources.replay import replay_in_batches
from tapewatch.sources.tables import load, read_output, upsert
from tapewatch.streaming.job import MicroBatch, StreamJob
from tapewatch.workspace import new_workspace

RUNNING_COUNT_SCHEMA = columns(security_id=TEXT, quote_count=LONG)
LATEST_QUOTE_SCHEMA = columns(
    security_id=TEXT,
    msg_offset=LONG,
    quote_id=TEXT,
    bid_price=PRICE,
    ask_price=PRICE,
    quote_time=TIME,
)


def start_running_counts(job: StreamJob, quotes: DataFrame, table: str) -> None:
    """Maintain the quote count per security. Totals are upserted, so replays are idempotent."""
    counts = quotes.groupBy("security_id").agg(F.count("*").alias("quote_count"))

    def process_batch(updated_counts: DataFrame, _: MicroBatch) -> None:
        upsert(updated_counts, table, "security_id")

    job.each_batch("running_counts", counts, process_batch, output_mode="update")


def start_latest_quotes(job: StreamJob, quotes: DataFrame, table: str) -> None:
    """Maintain the latest usable quote per security. The target table is the only state."""

    def sort_key(quote: Column) -> Column:
        return F.struct(quote["quote_time"], quote["msg_offset"])

    def select_latest(existing: Column, incoming: Column) -> Column:
        return F.when(sort_key(incoming) > sort_key(existing), incoming).otherwise(
            existing
        )

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        quote = F.struct(*LATEST_QUOTE_SCHEMA.fieldNames())
        latest_quotes = batch_df.groupBy("security_id").agg(
            F.max_by(quote, sort_key(quote)).alias("quote")
        )
        upsert(latest_quotes.select("quote.*"), table, "security_id", select_latest)

    job.each_batch("latest_quotes", quotes.filter(is_usable_quote()), process_batch)


def _backfill(
    quotes: DataFrame,
    start_query: Callable[[StreamJob, DataFrame, str], None],
    schema: StructType,
    num_batches: int = 2,
) -> DataFrame:
    """Build a table by replaying stored quotes in batches, running the job once per batch."""
    spark = quotes.sparkSession
    workspace = new_workspace(spark, "quote-table")
    source = FolderLog(f"{workspace}/inbox")
    table = f"{workspace}/table"
    for _ in replay_in_batches(quotes, source.path, num_batches):
        with StreamJob(spark, f"{workspace}/job") as job:
            start_query(job, job.read("quotes", source, quotes.schema), table)
    return read_output(spark, table, schema)


def quote_running_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored quotes and return the final count per security."""
    quotes = load(spark, data_dir, QUOTE.table).select("msg_offset", "security_id")
    return _backfill(quotes, start_running_counts, RUNNING_COUNT_SCHEMA)


def latest_quote_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored quotes and return the latest usable quote per security."""
    quotes = load(spark, data_dir, QUOTE.table).drop("arrived_at")
    return _backfill(quotes, start_latest_quotes, LATEST_QUOTE_SCHEMA)
