"""Test the physical plan properties that determine whether the jobs scale."""

import contextlib
import io
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.catalog import QUERIES
from tapewatch.functions.times import MILLISECOND, from_micros
from tapewatch.operators.decoding import decode, readable
from tapewatch.operators.rules import detect, recent_mids
from tapewatch.plans import activity, investigation
from tapewatch.schemas import PRICE, QUOTE
from tapewatch.sources.tables import load, load_market
from tapewatch.streaming.settings import overridden

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
QUERIES_WITH_JOINS = [
    "execution_quote_pairs",
    "price_rule_backtest",
    "alert_evidence_bundles",
    "security_daily_scorecard",
    "feed_idle_periods",
    "next_alert_page",
    "reader_lag",
    "alert_routing_audit",
    "alert_review_sample",
    "execution_volume_forecast",
    "co_spike_groups",
    "read_and_commit_pages",
    "trade_to_ledger_trace",
]


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with overridden(spark, LARGE_DATA_CONF):
        yield


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the plans of intermediate actions, which the final query plan does not show."""
    df_class = type(spark.range(0))
    captured_plans = []

    def capture_plan(action):
        return lambda df: captured_plans.append(get_query_plan(df)) or action(df)

    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    monkeypatch.setattr(df_class, "collect", capture_plan(df_class.collect))
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    return captured_plans


@pytest.mark.parametrize("name", QUERIES_WITH_JOINS)
def test_queries_use_only_equi_joins(spark, sample_data, plans, name):
    plans.append(get_query_plan(QUERIES[name](spark, sample_data)))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )


def test_as_of_join_scans_each_table_twice(spark, sample_data, plans):
    plans.append(get_query_plan(QUERIES["prevailing_quote_match"](spark, sample_data)))
    assert count_operators("".join(plans), "Scan parquet") == 4


def test_detection_uses_one_join_with_filter_pushdown_and_column_pruning(
    spark, sample_data
):
    plan = get_query_plan(detect(*load_market(spark, sample_data)))
    # One shuffle aggregates duplicate quotes, two feed the join, and one computes window counts.
    assert (
        count_operators(plan, "SortMergeJoin"),
        count_operators(plan, "Exchange"),
    ) == (1, 4)
    assert "PushedFilters: [IsNotNull(security_id), IsNotNull(quote_time)]" in plan
    assert "arrived_at" not in plan


def test_json_is_parsed_once_despite_downstream_filters(spark, sample_data):
    quotes_df = readable(
        decode(load(spark, sample_data, QUOTE.raw_table), QUOTE), QUOTE
    )
    assert (
        get_query_plan(quotes_df.filter("bid_price < ask_price")).count("from_json(")
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        recent_mids,
        investigation.prevailing_quotes,
        investigation.evidence,
        lambda executions_df, quotes_df: activity.detect_sliding_spikes(executions_df),
    ],
    ids=["interval join", "as-of join", "nearest quotes", "sliding counts"],
)
def test_single_security_does_not_cause_partition_skew(spark, job):
    base_df = spark.range(40_000).select(
        F.col("id").alias("msg_offset"), F.lit("ONLY").alias("security_id")
    )
    time = from_micros(F.col("msg_offset") * 400 * MILLISECOND)
    price = F.lit(1).cast(PRICE)
    quotes_df = base_df.withColumns(
        {
            "quote_id": F.lit("q"),
            "bid_price": price,
            "ask_price": price,
            "quote_time": time,
        }
    )
    executions_df = base_df.withColumns(
        {
            "execution_id": F.lit("e"),
            "execution_price": price * 2,
            "execution_time": time,
        }
    )
    # Hash every column so Spark cannot prune the work whose distribution is being measured.
    tasks_df = job(executions_df, quotes_df).select(
        F.spark_partition_id().alias("task"), F.xxhash64("*")
    )
    sizes = Counter(task for task, _ in tasks_df.collect()).items()
    assert len(sizes) == 8 and max(size for _, size in sizes) < 0.2 * sum(
        size for _, size in sizes
    )


def test_duplicates_do_not_cause_join_explosion(spark):
    """Without pre-aggregation, joining these rows would take 250 billion comparisons."""
    num_duplicates = 500_000
    time = from_micros(F.lit(0))
    base_df = spark.range(num_duplicates).selectExpr(
        "id AS msg_offset", "'ONLY' AS security_id"
    )
    price = F.lit(1).cast(PRICE)
    quotes_df = base_df.withColumns(
        {
            "quote_id": F.lit("q"),
            "bid_price": price,
            "ask_price": price,
            "quote_time": time,
        }
    )
    price_with_outlier = F.when(F.col("msg_offset") == 0, price * 2).otherwise(price)
    executions_df = base_df.withColumns(
        {
            "execution_id": F.lit("e"),
            "execution_price": price_with_outlier,
            "execution_time": time,
        }
    )
    alert_counts = (
        detect(executions_df, quotes_df).groupBy("fraud_type").count().collect()
    )
    assert dict(alert_counts) == {"PRICE_DEVIATION": num_duplicates, "VOLUME_SPIKE": 1}
