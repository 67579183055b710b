"""Test the detection rules on boundary cases with hand-computed expected results."""

from collections import Counter

import pytest

from tapewatch.operators.rules import RuleConfig, detect
from tests.rows import at, execution, make_dataframe, quote

# Security ID -> (quotes, (execution time, execution price), expected alerts).
CASES = {
    "normal": ([(0,)], (50, "100.05"), []),
    "quote at the far end": ([(0,)], (100, "102.00"), ["PDEV MEDIUM"]),
    "quote just too old": ([(0,)], (101, "102.00"), ["NOQ HIGH"]),
    "quote a microsecond too old": ([(0,)], (100.001, "100.00"), ["NOQ HIGH"]),
    "same instant": ([(0,)], (0, "96.00"), ["PDEV HIGH"]),
    "quote afterwards": ([(1,)], (0, "100.00"), ["NOQ HIGH"]),
    "exactly one percent": ([(0,)], (50, "101.00"), []),
    "exactly three percent": ([(0,)], (50, "103.00"), ["PDEV MEDIUM"]),
    "two quotes": (
        [(0,), (30, "101.99", "102.01")],
        (50, "104.00"),
        ["PDEV HIGH", "PDEV MEDIUM"],
    ),
    "quote without id": (
        [(0, "100", "100", None)],
        (50, "102.00"),
        ["NOQ HIGH", "PDEV MEDIUM"],
    ),
    "quote without bid": ([(0, None)], (50, "150.00"), []),
    "zero mid": ([(0, "0.00", "0.00")], (50, "1.00"), ["PDEV HIGH"]),
    "zero against zero": ([(0, "0.00", "0.00")], (50, "0.00"), []),
    "negative mid": ([(0, "-1.00", "-1.00")], (50, "5.00"), []),
    "over one percent only in doubles": (
        [(0, "37.99", "38.01")],
        (50, "38.38"),
        ["PDEV MEDIUM"],
    ),
    "no time": ([(0,), (None,)], (None, "100.00"), ["NOQ HIGH"]),
    None: ([(0,)], (50, "100.00"), ["NOQ HIGH"]),
}


def collect_alerts(spark, executions, quotes, rules=RuleConfig()):
    tables = make_dataframe(spark, "trade_executions", executions), make_dataframe(
        spark, "market_quotes", quotes
    )
    payload_dfs = [table.drop("msg_offset", "arrived_at") for table in tables]
    return sorted(map(tuple, detect(*payload_dfs, rules).collect()), key=repr)


def test_quote_rules_handle_boundary_cases(spark):
    quotes = [
        quote(name, *args)
        for name, (quote_args, _, _) in CASES.items()
        for args in quote_args
    ]
    executions = [execution(name, *args) for name, (_, args, _) in CASES.items()]
    alert_counts = Counter(
        (security, f"{event_id.split('-')[0]} {severity}")
        for event_id, security, _, severity, _, _ in collect_alerts(
            spark, executions, quotes
        )
    )
    expected = [
        (name, label) for name, (_, _, labels) in CASES.items() for label in labels
    ]
    assert alert_counts == Counter(expected)


def test_price_alert_details_round_mid_half_up(spark):
    quotes = [
        quote("A", 0, "1.00", "1.01"),
        quote("B", 0),
        quote("C", 0, "10000000", "10000000"),
    ]
    executions = [execution(name, 0, "1.10", name) for name in "ABC"]
    assert [row[4] for row in collect_alerts(spark, executions, quotes)] == [
        "Execution price 1.10 vs quote mid 1.01",
        "Execution price 1.10 vs quote mid 100.0",
        "Execution price 1.10 vs quote mid 1.0E7",
    ]


def test_volume_rule_fires_only_when_window_count_exceeds_limit(spark):
    bursts = {"twenty": (20, 400), "over": (21, 400), "last on the edge": (21, 500)}
    times = [
        (name, n * gap) for name, (size, gap) in bursts.items() for n in range(size)
    ]
    alerts = collect_alerts(
        spark, [execution(*t) for t in times], [quote(*t) for t in times]
    )
    assert alerts == [
        (
            "VOL-over-2024-01-01 10:00:10.000",
            "over",
            "VOLUME_SPIKE",
            "MEDIUM",
            "21 executions in a 10s window",
            at(10_000),
        )
    ]


def test_rule_config_controls_thresholds_and_alert_details(spark):
    rules = RuleConfig(250, 0.001, 0.002, window_seconds=60, volume_limit=1)
    executions = [
        execution("A", 250, "100.30", "near"),
        execution("A", 30_000, "100.00", "far"),
    ]
    alerts = collect_alerts(spark, executions, [quote("A", 0)], rules)
    assert [(row[0], row[3], row[4]) for row in alerts] == [
        ("NOQ-far", "HIGH", "Execution without a quote in the previous 250 ms"),
        ("PDEV-near", "HIGH", "Execution price 100.30 vs quote mid 100.0"),
        ("VOL-A-2024-01-01 10:01:00.000", "MEDIUM", "2 executions in a 60s window"),
    ]


@pytest.mark.parametrize("wrong", [{"lookback_ms": -1}, {"window_seconds": 0}])
def test_rule_config_rejects_invalid_parameters(wrong):
    with pytest.raises(ValueError):
        RuleConfig(**wrong)
