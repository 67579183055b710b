"""Explicit schemas for records and stored tables. Schema inference is never used.

All timestamps are UTC without a time zone. Each message log row has ``msg_offset``, its unique
offset in that log, and ``arrived_at``, its ingestion time. All content fields are nullable.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
PRICE = DecimalType(10, 2)
TIME = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def with_log_fields(schema: StructType) -> StructType:
    """Prepend ``msg_offset`` and append ``arrived_at`` to ``schema``."""
    return StructType(
        [StructField("msg_offset", LONG), *schema, StructField("arrived_at", TIME)]
    )


@dataclass(frozen=True)
class RecordType:
    """A message type, with its schema and the names of its decoded and raw tables."""

    table: str
    raw_table: str
    schema: StructType
    id_column: str
    time_column: str

    @property
    def fields(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def price_columns(self) -> list[str]:
        return [field.name for field in self.schema if field.dataType == PRICE]


QUOTE = RecordType(
    table="market_quotes",
    raw_table="quote_messages",
    schema=columns(
        quote_id=TEXT,
        security_id=TEXT,
        bid_price=PRICE,
        ask_price=PRICE,
        quote_time=TIME,
    ),
    id_column="quote_id",
    time_column="quote_time",
)
EXECUTION = RecordType(
    table="trade_executions",
    raw_table="execution_messages",
    schema=columns(
        execution_id=TEXT, security_id=TEXT, execution_price=PRICE, execution_time=TIME
    ),
    id_column="execution_id",
    time_column="execution_time",
)
ALERT = RecordType(
    table="fraud_alerts",
    raw_table="alert_messages",
    schema=columns(
        event_id=TEXT,
        security_id=TEXT,
        fraud_type=TEXT,
        severity=TEXT,
        details=TEXT,
        event_time=TIME,
    ),
    id_column="event_id",
    time_column="event_time",
)
MARKET_FEEDS = (QUOTE, EXECUTION)

MESSAGE_SCHEMA = with_log_fields(columns(msg_key=TEXT, payload=TEXT))
NOTIFICATION_SCHEMA = columns(
    alert_id=TEXT, severity=TEXT, message=TEXT, security_id=TEXT
)
CYCLE_NOTIFICATION_SCHEMA = StructType([*columns(cycle_end=TIME), *NOTIFICATION_SCHEMA])
LEDGER_ENTRY_SCHEMA = StructType([*NOTIFICATION_SCHEMA, *columns(received_at=TIME)])
REQUEST_SCHEMA = columns(request_id=LONG, body=TEXT, received_at=TIME)
RESPONSE_SCHEMA = columns(status_code=INT, error_text=TEXT)
COMMIT_SCHEMA = columns(
    commit_id=LONG, reader_group=TEXT, last_offset=LONG, committed_at=TIME
)

TABLE_SCHEMAS = {
    QUOTE.table: with_log_fields(QUOTE.schema),
    EXECUTION.table: with_log_fields(EXECUTION.schema),
    ALERT.table: with_log_fields(ALERT.schema),
    QUOTE.raw_table: MESSAGE_SCHEMA,
    EXECUTION.raw_table: MESSAGE_SCHEMA,
    ALERT.raw_table: with_log_fields(columns(payload=TEXT)),
    "reader_commits": COMMIT_SCHEMA,
    "notification_requests": REQUEST_SCHEMA,
    "notification_ledger": LEDGER_ENTRY_SCHEMA,
    "delivery_attempts": StructType(
        [
            *columns(attempt_id=LONG),
            *NOTIFICATION_SCHEMA,
            *columns(sent_at=TIME),
            *RESPONSE_SCHEMA,
        ]
    ),
    "receiver_outages": StructType(
        [*columns(outage_id=LONG, starts_at=TIME, ends_at=TIME), *RESPONSE_SCHEMA]
    ),
    "execution_reviews": columns(
        review_id=LONG, execution_offset=LONG, verdict=TEXT, reviewed_at=TIME
    ),
}
