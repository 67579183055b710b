"""Tests for ``KafkaLog`` using a fake, file-backed connector instead of a broker."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tapewatch.operators.decoding import readable
from tapewatch.plans.messages import publish
from tapewatch.plans.readers import AlertLogReader
from tapewatch.schemas import EXECUTION
from tapewatch.sources.logs import FolderLog, KafkaLog, open_log
from tapewatch.streaming.ingest import read_decoded_stream
from tapewatch.streaming.job import Mode, StreamJob
from tapewatch.streaming.lateness import (
    late_counts,
    start_late_counts,
    start_message_status,
)
from tapewatch.streaming.triage import start_single_triage
from tests.rows import alert, at, execution, make_dataframe, payload


@pytest.fixture
def topic(spark, tmp_path):
    class FakeStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.value = (
                f"{options['subscribe']} from {options['startingOffsets']}".encode()
            )

        def initialOffset(self):
            return {"read": False}

        def read(self, start):
            record = (b"KEY", self.value, 3, 7, datetime(2025, 3, 9, 2, 30, tzinfo=UTC))
            return iter([] if start["read"] else [record]), {"read": True}

        def readBetweenOffsets(self, start, end):
            return self.read(start)[0]

    class FakeWriter(DataSourceWriter):
        def __init__(self, options):
            self.path = f"{options['kafka.bootstrap.servers']}/{options['topic']}"

        def write(self, records):
            for record in records:
                with open(self.path, "a") as topic_file:
                    topic_file.write(json.dumps([record.key, record.value]) + "\n")
            return WriterCommitMessage()

    class FileTopic(DataSource):
        def schema(self):
            return "key binary, value binary, partition int, offset long, timestamp timestamp"

        def simpleStreamReader(self, schema):
            return FakeStreamReader(self.options)

        def writer(self, schema, overwrite):
            return FakeWriter(self.options)

    spark.dataSource.register(FileTopic)
    return KafkaLog(str(tmp_path), "trades", rows_per_wave=40, connector="FileTopic")


def test_kafka_records_are_converted_to_log_messages(spark, topic, tmp_path):
    received = []
    with StreamJob(spark, str(tmp_path / "job"), Mode.LIVE, from_latest=True) as job:
        messages = job.read("trades", topic)
        job.each_batch(
            "read", messages, lambda batch_df, _: received.extend(batch_df.collect())
        )
        job.catch_up()
        job.stop()
    assert received == [
        (7 * 1024 + 3, "KEY", "trades from latest", datetime(2025, 3, 9, 2, 30))
    ]


def test_batched_publish_preserves_order_per_key(spark, topic, tmp_path):
    rows = [
        execution("AAB"[n % 3], 0, "1", str(n)) | {"msg_offset": n}
        for n in range(99, -1, -1)
    ]
    publish(make_dataframe(spark, "trade_executions", rows), EXECUTION, topic)
    records = [
        json.loads(line) for line in (tmp_path / "trades").read_text().splitlines()
    ]
    for security in "AB":
        ids = [
            int(json.loads(value)["execution_id"])
            for key, value in records
            if key == security
        ]
        assert ids == [n for n in range(100) if "AAB"[n % 3] == security]


def test_publish_does_not_rescan_source_for_each_batch(spark, topic, tmp_path):
    num_rows = 8 * topic.rows_per_wave
    rows_read = spark.sparkContext.accumulator(0)
    offset = F.udf(lambda n: rows_read.add(1) or n, "long").asNondeterministic()("id")
    messages = spark.range(num_rows, numPartitions=2).select(
        offset.alias("msg_offset"),
        F.lit("A").alias("msg_key"),
        F.expr("string(id) AS payload"),
    )
    topic.publish(messages, "part")
    records = [
        json.loads(line) for line in (tmp_path / "trades").read_text().splitlines()
    ]
    assert [int(value) for _, value in records] == list(range(num_rows))
    assert rows_read.value <= 3 * num_rows


@pytest.fixture
def uneven_topic(spark):
    """A skewed topic: eight ordered partitions span the same ten minutes; p has 2**p messages."""
    records = [
        (
            None,
            payload(row | alert("same", str(ms))).encode(),
            p,
            n,
            at(ms).replace(tzinfo=UTC),
        )
        for p in range(8)
        for n in range(2**p)
        for ms in [600_000 * (n + 1) // 2**p]
        for row in [execution("A", ms)]
    ]

    class FakeBatchReader(DataSourceReader):
        def read(self, partition):
            return iter(records)

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"read": False}

        def read(self, start):
            return iter([] if start["read"] else records), {"read": True}

        def readBetweenOffsets(self, start, end):
            return self.read(start)[0]

    class UnevenTopic(DataSource):
        def schema(self):
            return "key binary, value binary, partition int, offset long, timestamp timestamp"

        def reader(self, schema):
            return FakeBatchReader()

        def simpleStreamReader(self, schema):
            return FakeStreamReader()

    spark.dataSource.register(UnevenTopic)
    return KafkaLog("nowhere", "trades", connector="UnevenTopic")


def test_partition_skew_causes_no_late_rows_or_reordering(
    spark, uneven_topic, tmp_path
):
    counts_path, status_path, *triage_paths = (str(tmp_path / name) for name in "abcde")
    with StreamJob(spark, str(tmp_path / "job"), Mode.LIVE) as job:
        executions = readable(
            read_decoded_stream(job, uneven_topic, EXECUTION), EXECUTION
        )
        start_late_counts(job, executions, counts_path)
        start_message_status(job, uneven_topic, status_path)
        start_single_triage(job, uneven_topic, *triage_paths)
        job.catch_up()
        job.stop()
    totals = (
        late_counts(spark, counts_path).groupBy().sum("counted_rows", "dropped_rows")
    )
    assert totals.first() == (255, 0)
    assert spark.read.parquet(status_path).groupBy("status").count().collect() == [
        ("punctual", 255)
    ]
    assert spark.read.parquet(triage_paths[0]).first().security_id == str(
        600_000 // 128
    )


def test_reader_does_not_skip_offsets_in_lagging_partition(
    spark, uneven_topic, tmp_path
):
    reader = AlertLogReader(
        "desk", str(tmp_path / "commits"), str(tmp_path / "in"), uneven_topic.partitions
    )
    full_df = uneven_topic.read(spark)
    early_df = full_df.filter(f"arrived_at < TIMESTAMP_NTZ '{at(400_000)}'")
    pages = [reader.read(early_df, 50), reader.read(early_df), reader.read(full_df)]
    offsets = [row.msg_offset for page in pages for row in page.collect()]
    assert sorted(offsets) == sorted(row.msg_offset for row in full_df.collect())


def test_open_log_parses_uris():
    assert open_log("kafka://a:9092,b:9092/alerts") == KafkaLog(
        "a:9092,b:9092", "alerts"
    )
    assert open_log("hdfs://store/alerts") == FolderLog("hdfs://store/alerts")
    assert open_log("/alerts?maxFilesPerTrigger=2").options == {
        "maxFilesPerTrigger": "2"
    }
    with pytest.raises(ValueError):
        open_log("kafka://a:9092")
