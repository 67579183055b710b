"""The execution archive: one row per trade, partitioned by ``trade_date``.

Short ids collide, so trades use a composite key of execution id, security id and execution time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tapewatch.operators.decoding import (
    decode,
    readable,
    rejects,
    find_null_key_rejects,
)
from tapewatch.schemas import EXECUTION, PRICE, TEXT, TIME, columns
from tapewatch.sources import files
from tapewatch.sources.tables import (
    append_once,
    recover_staged_rewrites,
    load,
    read_output,
    replace_partitions,
    rewrite_partitions,
)
from tapewatch.workspace import materialize, new_workspace

TRADE_KEY = ["execution_id", "security_id", "execution_time"]

# ``changed_by`` is the session that last modified the trade; ``change`` is the type of change.
_ARCHIVE_SCHEMA = columns(
    execution_id=TEXT,
    security_id=TEXT,
    execution_time=TIME,
    execution_price=PRICE,
    change=TEXT,
    changed_by=TEXT,
    trade_date=DateType(),
)


def _get_latest_trades(executions: DataFrame) -> DataFrame:
    return executions.groupBy(*TRADE_KEY).agg(
        F.max_by("execution_price", "msg_offset").alias("execution_price"),
        F.col("execution_time").cast("date").alias("trade_date"),
    )


def _filter_to_trade_dates(archived: DataFrame, trades: DataFrame) -> DataFrame:
    dates = [date for (date,) in trades.select("trade_date").distinct().collect()]
    return archived.filter(F.col("trade_date").isin(dates))


def initialize_archive(
    executions: DataFrame, archive_path: str, quarantine_path: str
) -> None:
    """Create the archive from decoded executions. Does nothing if it is already initialized."""

    def run_initial_load() -> bool:
        append_once(
            find_null_key_rejects(executions, EXECUTION, TRADE_KEY),
            quarantine_path,
            "archive-opening",
        )
        null_audit_cols = dict.fromkeys(
            ("change", "changed_by"), F.lit(None).cast(TEXT)
        )
        trades = _get_latest_trades(executions.dropna(subset=TRADE_KEY)).withColumns(
            null_audit_cols
        )
        replace_partitions(
            trades.hint("rebalance", "trade_date"), archive_path, "trade_date"
        )
        return True

    files.get_or_create_json(
        executions.sparkSession, f"{archive_path}/_opened", run_initial_load
    )


def merge_session(
    messages: DataFrame, session_id: str, archive_path: str, quarantine_path: str
) -> None:
    """Upsert a session's raw execution messages, keeping the latest message for each trade.

    Only partitions with a new trade or a corrected price are rewritten, so a rerun writes nothing.
    """
    spark = messages.sparkSession
    recover_staged_rewrites(spark, archive_path, "trade_date")
    decoded = materialize(decode(messages, EXECUTION, TRADE_KEY))
    append_once(rejects(decoded, EXECUTION), quarantine_path, f"archive-{session_id}")

    trades = readable(decoded, EXECUTION)
    archived = read_output(spark, archive_path, _ARCHIVE_SCHEMA)
    trade_dates = trades.select(
        F.col("execution_time").cast("date").alias("trade_date")
    )
    old_values = F.struct("execution_price").alias("old")
    existing = _filter_to_trade_dates(archived, trade_dates).select(
        *TRADE_KEY, old_values
    )
    change_type = F.when(F.col("old").isNull(), "inserted").when(
        ~F.col("old.execution_price").eqNullSafe(F.col("execution_price")), "updated"
    )
    upserts = materialize(
        _get_latest_trades(trades)
        .join(existing, TRADE_KEY, "left")
        .withColumns({"change": change_type, "changed_by": F.lit(session_id)})
        .filter(F.col("change").isNotNull())
        .drop("old")
    )
    unchanged = _filter_to_trade_dates(archived, upserts).join(
        upserts, TRADE_KEY, "left_anti"
    )
    merged = unchanged.unionByName(upserts)
    rewrite_partitions(
        merged.hint("rebalance", "trade_date"), archive_path, "trade_date"
    )


def read_archive(spark: SparkSession, archive_path: str, session_id: str) -> DataFrame:
    """Read all trades, with ``merge_result`` showing how the session's merge affected each one."""
    merge_result = F.when(F.col("changed_by") == session_id, F.col("change")).otherwise(
        "unchanged"
    )
    archived = read_output(spark, archive_path, _ARCHIVE_SCHEMA)
    return archived.select(
        *TRADE_KEY, "execution_price", merge_result.alias("merge_result")
    )


def execution_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored executions, merge in the raw execution log and return the result."""
    workspace = new_workspace(spark, "archive")
    archive_path = f"{workspace}/trades"
    quarantine_path = f"{workspace}/quarantine"
    session_id = "raw-log"
    initialize_archive(
        load(spark, data_dir, EXECUTION.table), archive_path, quarantine_path
    )
    merge_session(
        load(spark, data_dir, EXECUTION.raw_table),
        session_id,
        archive_path,
        quarantine_path,
    )
    return read_archive(spark, archive_path, session_id)
