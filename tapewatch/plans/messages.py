"""Batch jobs that publish stored rows as raw messages and quarantine malformed messages."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.payloads import to_payload
from tapewatch.operators.decoding import decode, rejects
from tapewatch.schemas import ALERT, MARKET_FEEDS, RecordType
from tapewatch.sources.logs import FolderLog, MessageLog
from tapewatch.sources.tables import append_once, load
from tapewatch.workspace import new_workspace


def publish(
    df: DataFrame,
    record: RecordType,
    topic: MessageLog,
    idempotency_key: str | None = None,
) -> None:
    """Publish decoded rows as JSON messages keyed by security, preserving stored order per key.

    A ``FolderLog`` accepts each ``idempotency_key`` only once, so a rerun with that key is a no-op.
    """
    messages = df.withColumns(
        {"msg_key": F.col("security_id"), "payload": to_payload(record.fields)}
    )
    topic.publish(messages, idempotency_key or uuid.uuid4().hex)


def publish_market_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each stored feed to its own topic, then read back and return the messages."""
    workspace = new_workspace(spark, "topics")
    published_dfs = []
    for record in MARKET_FEEDS:
        topic = FolderLog(f"{workspace}/{record.table}")
        publish(load(spark, data_dir, record.table), record, topic)
        payload_fields = F.json_tuple("payload", record.id_column, record.time_column)
        published_dfs.append(
            topic.read(spark).select(
                F.lit(record.table).alias("topic"),
                F.col("msg_offset").alias("source_offset"),
                "msg_key",
                "payload",
                payload_fields.alias("record_id", "time_text"),
            )
        )
    return reduce(DataFrame.unionByName, published_dfs)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed messages from all three raw logs to a quarantine table and return it."""
    rejected_dfs = [
        rejects(decode(load(spark, data_dir, record.raw_table), record), record)
        for record in (*MARKET_FEEDS, ALERT)
    ]
    quarantine_path = f"{new_workspace(spark, 'rejects')}/quarantine"
    return append_once(
        reduce(DataFrame.unionByName, rejected_dfs), quarantine_path, "stored-logs"
    )
