"""Test out-of-order events, late data, idle sources and starting offsets on hand-built feeds."""

import time
from pathlib import Path

import pytest

from tapewatch.functions.times import HOUR, MILLISECOND, SECOND
from tapewatch.operators.rules import RuleConfig
from tapewatch.schemas import ALERT
from tapewatch.sources.files import DoubleBufferedValue
from tapewatch.sources.generated import generate_quote_stream, generate_quote_table
from tapewatch.sources.tables import read_output
from tapewatch.streaming.detection import start_rules
from tapewatch.streaming.job import Mode, StreamJob
from tapewatch.streaming.windows import quote_floods, quote_window_counts
from tests.rows import Inbox, at, execution, quote


class Market:
    def __init__(self, spark, work_dir):
        self.spark = spark
        self.job_folder = str(work_dir / "job")
        self.executions = Inbox(work_dir, "trade_executions")
        self.quotes = Inbox(work_dir, "market_quotes")
        self.alerts = str(work_dir / "alerts")
        self.rules = RuleConfig()

    def reach(self, ms):
        """Advance event time on both feeds to `ms` without triggering an alert."""
        self.executions.deliver([execution("CLOCK", ms)])
        self.quotes.deliver([quote("CLOCK", ms)])

    def start(self, job):
        feeds = self.executions.stream(job), self.quotes.stream(job)
        start_rules(job, *feeds, self.alerts, self.rules)

    def run(self, mode=Mode.ONCE, idle_after=HOUR, **options):
        with StreamJob(
            self.spark, self.job_folder, mode, idle_after=idle_after, **options
        ) as job:
            self.start(job)
        return job

    def alert_ids(self):
        alerts_df = read_output(self.spark, self.alerts, ALERT.schema)
        return sorted(row.event_id for row in alerts_df.collect())


@pytest.fixture
def market(spark, tmp_path):
    return Market(spark, tmp_path)


def test_accepts_out_of_order_rows_and_counts_late_rows(spark, market):
    market.executions.deliver(
        [execution("A", 9_950, "105.00", "waits"), execution("A", None)]
    )
    market.reach(14_950)
    market.run()
    assert market.alert_ids() == ["NOQ-e"]

    market.quotes.deliver([quote("A", 9_900)])
    market.reach(15_000)
    assert market.run().late_rows == 0
    assert market.alert_ids() == ["NOQ-e", "PDEV-waits"]

    at_watermark = execution("A", 10_000, "105.00", "across")
    late = execution("B", 9_000, "1.00", "late")
    market.executions.deliver([at_watermark, late])
    market.reach(60_000)
    assert market.run().late_rows == 1
    assert market.alert_ids() == ["NOQ-e", "PDEV-across", "PDEV-waits"]
    progress = DoubleBufferedValue(
        spark, f"{market.job_folder}/staged/detection-progress", {}
    )
    assert len(progress.value["parts"]) == 1


def test_alerts_are_emitted_exactly_once_as_soon_as_final(market):
    market.rules = RuleConfig(window_seconds=600, volume_limit=1)
    market.executions.deliver(
        [execution("A", 1_000, "105.00", "far"), execution("A", 2_000)]
    )
    market.quotes.deliver([quote("A", 950)])
    market.run()
    assert market.alert_ids() == ["PDEV-far"]

    market.quotes.deliver([quote("A", 950)])
    market.reach(7_001)
    market.run()
    assert market.alert_ids() == ["NOQ-e", "PDEV-far", "PDEV-far"]

    market.executions.deliver([execution("B", 500, execution_id="straggler")])
    market.reach(605_000)
    assert market.run().late_rows == 0
    spike_id = "VOL-A-2024-01-01 10:10:00.000"
    assert market.alert_ids() == [
        "NOQ-e",
        "NOQ-straggler",
        "PDEV-far",
        "PDEV-far",
        spike_id,
    ]


def test_watermark_tracks_slowest_partition(market):
    def deliver(batch_index, *times):
        for inbox, make_row in ((market.executions, execution), (market.quotes, quote)):
            inbox.log.partitions = 2
            inbox.deliver(
                [
                    make_row("A", ms) | {"msg_offset": 2 * batch_index + n}
                    for n, ms in enumerate(times)
                ]
            )

    deliver(0, 90_000, 1_000)
    market.run()
    deliver(1, 91_000, 2_000)
    assert market.run().late_rows == 0
    deliver(2, 92_000, 92_000)
    market.run()
    deliver(3, 93_000, 3_000)
    assert market.run().late_rows == 2


def test_inactive_feed_delays_scheduled_alerts_until_idle_timeout(market):
    market.reach(0)
    market.executions.deliver(
        [execution("A", 1_000, execution_id="alone"), execution("A", 20_000)]
    )
    market.run()
    market.run()
    assert market.alert_ids() == []
    market.run(idle_after=MILLISECOND)
    assert market.alert_ids() == ["NOQ-alone"]


def test_live_job_emits_alerts_when_quote_feed_is_empty(market):
    timing = {"every": 100 * MILLISECOND, "idle_after": SECOND}
    with StreamJob(market.spark, market.job_folder, Mode.LIVE, **timing) as job:
        market.start(job)
        for expected_count, ms in enumerate(range(0, 100_000, 20_000)):
            market.executions.deliver([execution("A", ms)])
            job.catch_up()
            assert len(market.alert_ids()) == expected_count
        job.stop()
    assert len(list(Path(market.job_folder).glob("clocks/quotes/ticks/[!.]*"))) <= 2
    assert len(list(Path(market.job_folder).glob("staged/detection/part=*"))) == 1


def test_latest_starting_offset_applies_only_to_first_run(market):
    market.quotes.deliver([quote("A", 0)])
    market.executions.deliver([execution("B", 0, execution_id="old")])
    market.run(from_latest=True)
    market.executions.deliver([execution("A", 50, execution_id="new")])
    market.run(Mode.BACKLOG, from_latest=True)
    assert market.alert_ids() == ["NOQ-new"]

    with pytest.raises(RuntimeError, match="closed"):
        market.run()


def test_rate_limit_splits_micro_batches_but_is_rejected_for_windowed_backlog(
    spark, market
):
    market.quotes.log.options["maxFilesPerTrigger"] = "2"
    for ms in range(3):
        market.reach(ms)
    batch_sizes = []
    with StreamJob(spark, market.job_folder) as job:
        job.each_batch(
            "cut",
            market.quotes.stream(job),
            lambda df, _: batch_sizes.append(df.count()),
        )
    assert batch_sizes == [2, 1]
    with pytest.raises(ValueError, match="one micro-batch"):
        with StreamJob(spark, market.job_folder, Mode.BACKLOG) as job:
            quote_window_counts(job, market.quotes.stream(job))


def test_quote_flood_detection_waits_for_both_feeds(spark, market, tmp_path):
    def run_flood_detection():
        with StreamJob(market.spark, market.job_folder, idle_after=HOUR) as job:
            floods_df = quote_floods(
                job, market.executions.stream(job), market.quotes.stream(job)
            )
            job.append("floods", floods_df, str(tmp_path / "floods"))
        return sorted(
            spark.read.schema(floods_df.schema)
            .parquet(str(tmp_path / "floods"))
            .collect()
        )

    quote_counts = {"untraded": 21, "quiet": 20, "traded": 30, "hardly traded": 31}
    market.quotes.deliver(
        [quote(name, n) for name, count in quote_counts.items() for n in range(count)]
    )
    market.quotes.deliver([quote("CLOCK", 60_000)])
    assert run_flood_detection() == []
    market.executions.deliver(
        [execution(name, 5) for name in ("traded", "hardly traded")] * 3
    )
    market.executions.deliver([execution("CLOCK", 60_000)])
    assert run_flood_detection() == [
        ("hardly traded", at(0), 31, 3),
        ("untraded", at(0), 21, 0),
    ]


def test_batch_error_fails_live_job(market):
    def fail_batch(batch_df, batch):
        raise ValueError("made-up failure")

    market.reach(0)
    with pytest.raises(Exception, match="made-up failure"):
        with StreamJob(market.spark, market.job_folder, Mode.LIVE) as job:
            job.each_batch("failing", market.quotes.stream(job), fail_batch)
    assert not market.spark.streams.active


def test_generated_table_is_deterministic(spark):
    quotes = generate_quote_table(spark).collect()
    assert len(quotes) == 1000 and quotes == generate_quote_table(spark).collect()
    assert {len(row.security_id) for row in quotes} == {1}
    assert all(0 < row.bid_price < row.ask_price for row in quotes)


def test_generated_stream_emits_five_quotes_per_second(spark, tmp_path):
    counts, deadline = {}, time.monotonic() + 60

    def record_counts(batch_df, batch):
        counts.update(batch_df.groupBy("window_start").sum("quote_count").collect())

    with StreamJob(spark, str(tmp_path), Mode.LIVE, tolerance=0) as job:
        job.each_batch(
            "counts",
            quote_window_counts(job, generate_quote_stream(spark), SECOND),
            record_counts,
        )
        while len(counts) < 3 and time.monotonic() < deadline:
            time.sleep(0.1)
        job.stop()
    assert [counts[start] for start in sorted(counts)][1:3] == [5, 5]
