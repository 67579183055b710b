"""Builders for synthetic test rows and a file-based source for streaming tests."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewatch.schemas import TABLE_SCHEMAS
from tapewatch.sources.logs import FolderLog
from tapewatch.streaming.job import StreamJob

OPENING_TIME = datetime(2024, 1, 1, 10)


def at(ms: float | None) -> datetime | None:
    return None if ms is None else OPENING_TIME + timedelta(milliseconds=ms)


def _price(text: str | None) -> Decimal | None:
    return text and Decimal(text)


def quote(security, ms, bid="99.99", ask="100.01", quote_id="q") -> dict:
    return {
        "quote_id": quote_id,
        "security_id": security,
        "bid_price": _price(bid),
        "ask_price": _price(ask),
        "quote_time": at(ms),
    }


def execution(security, ms, price="100.00", execution_id="e") -> dict:
    return {
        "execution_id": execution_id,
        "security_id": security,
        "execution_price": _price(price),
        "execution_time": at(ms),
    }


def alert(
    event_id, security="AAA", severity="HIGH", kind="PRICE_DEVIATION", ms=0
) -> dict:
    return {
        "event_id": event_id,
        "security_id": security,
        "fraud_type": kind,
        "severity": severity,
        "details": "text",
        "event_time": at(ms),
    }


def payload(record: dict) -> str:
    def to_json_value(value):
        return float(value) if isinstance(value, Decimal) else value.isoformat()

    return json.dumps(record, default=to_json_value)


def message(record: dict | str | None, arrived_ms: float = 0) -> dict:
    text = payload(record) if isinstance(record, dict) else record
    return {"payload": text, "arrived_at": at(arrived_ms)}


def arrow_table(
    rows: list[dict], schema: StructType, first_offset: int = 0
) -> pa.Table:
    """Build an Arrow table, defaulting to sequential offsets and arrival at ``OPENING_TIME``."""
    rows_with_defaults = [
        {"msg_offset": offset, "arrived_at": OPENING_TIME} | row
        for offset, row in enumerate(rows, first_offset)
    ]
    return pa.Table.from_pylist(rows_with_defaults, to_arrow_schema(schema))


def make_dataframe(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(rows, TABLE_SCHEMAS[table]), TABLE_SCHEMAS[table]
    )


class Inbox:
    """A ``FolderLog`` test source with a standard table schema and one Parquet file per batch."""

    def __init__(self, parent_dir: Path, table: str) -> None:
        self.table = table
        self.folder = parent_dir / table
        self._next_offset = 0
        self.folder.mkdir()
        self.log = FolderLog(str(self.folder))

    def deliver(self, rows: list[dict] | pa.Table) -> None:
        if isinstance(rows, list):
            rows = arrow_table(rows, TABLE_SCHEMAS[self.table], self._next_offset)
        self._next_offset += len(rows) + 1
        pq.write_table(rows, self.folder / "_draft")
        (self.folder / "_draft").rename(self.folder / f"{self._next_offset}.parquet")

    def stream(self, job: StreamJob) -> DataFrame:
        return job.read(self.table, self.log, TABLE_SCHEMAS[self.table])
