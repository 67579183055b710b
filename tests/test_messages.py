"""Tests for message decoding and publishing. The malformed payloads are synthetic."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tapewatch.operators.decoding import decode, decode_requests, readable
from tapewatch.plans.messages import publish, publish_market_messages
from tapewatch.schemas import ALERT, EXECUTION, MARKET_FEEDS
from tapewatch.sources.logs import FolderLog
from tapewatch.sources.tables import load
from tests.compare import assert_same_rows
from tests.rows import OPENING_TIME, make_dataframe, message

REJECTION_REASONS = {
    None: "empty",
    "": "empty",
    " ": "not_object",
    "null": "not_object",
    '[{"execution_id": "a"}]': "not_object",
    '{"execution_id": "a"} and more': "not_object",
    '{"execution_id": "a"}, {}': "not_object",
    '{}],"seal":0}': "not_object",
    "{'execution_id': 'a'}": "not_object",
    '{"execution_id": "a",}': "not_object",
    '{"execution_price": NaN}': "not_object",
    '{"execution_price": 01}': "not_object",
    '{"note": "\\q"}': "not_object",
    '{"execution_price": "1,5"}': "bad_price",
    '{"execution_price": ""}': "bad_price",
    '{"execution_price": true}': "bad_price",
    '{"execution_price": 99999999.995}': "bad_price",
    '{"execution_price": 1e999999999, "execution_time": "never"}': "bad_price",
    '{"execution_price": 1e-999999999, "execution_time": "never"}': "bad_time",
    '{"execution_price": 1e8}': "bad_price",
    '{"execution_price": "."}': "bad_price",
    '{"execution_price": [1]}': "bad_price",
    '{"execution_time": "2025-02-29T00:00:00"}': "bad_time",
    '{"execution_time": "2025-01-01T24:00:00"}': "bad_time",
    '{"execution_time": "2025-01-01T00:00:00Z"}': "bad_time",
    '{"execution_time": "2025-01-01 00:00:00"}': "bad_time",
    '{"execution_time": "2025-01-01T00:00:00\\n"}': "bad_time",
    "{}": None,
    ' {"execution_price": null}\n': None,
    '{"EXECUTION_PRICE": "x", "inner": {"execution_price": "x"}}': None,
}


def decode_payloads(spark, record, payloads):
    df = decode(
        make_dataframe(spark, record.raw_table, [message(text) for text in payloads]),
        record,
    )
    return df.orderBy("msg_offset").collect()


def test_malformed_messages_report_first_rejection_reason(spark):
    rows = decode_payloads(spark, EXECUTION, REJECTION_REASONS)
    assert {
        text: row.reason for text, row in zip(REJECTION_REASONS, rows, strict=True)
    } == REJECTION_REASONS


def test_prices_are_rounded_from_exact_decimal_text(spark):
    prices = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999": "1",
        '"2.5"': "2.5",
    }
    prices |= {
        "12E-1": "1.2",
        "1e00002": "100",
        "1e-10000": "0",
        "0e50": "0",
        "-5e-3": "-0.01",
    }
    prices |= {
        f"0.{'0' * 60}1e62": "10",
        f"0e{'9' * 400}": "0",
        '"+.5"': "0.5",
        "4.9e-3": "0",
    }
    prices["9999999999499999e-8"] = "99999999.99"
    rows = decode_payloads(
        spark, EXECUTION, [f'{{"execution_price": {text}}}' for text in prices]
    )
    assert [row.execution_price for row in rows] == [
        Decimal(text) for text in prices.values()
    ]


def test_ids_preserve_original_text(spark):
    ids = {
        '" a "': " a ",
        "1.10": "1.10",
        "1e3": "1e3",
        "true": "true",
        "[1,2]": "[1,2]",
    }
    ids['"\\"execution_id\\": 5, "'] = '"execution_id": 5, '
    nested = [
        '{"execution_id":3,"px":38.50}',
        "[1.10,\n 1e2 ]",
        '{ "a": ["],\\"", {}] }',
        "{}",
    ]
    ids |= {text: text for text in nested} | {'"[ 1 \\u0061]"': "[ 1 a]"}
    for template in (
        '{"execution_id": %s}',
        ' {"x": [{"y": ","}], "execution_id" : %s\t, "z": 1} ',
    ):
        rows = decode_payloads(spark, EXECUTION, [template % text for text in ids])
        assert [row.execution_id for row in rows] == list(ids.values())


def test_unicode_escaped_field_names_are_recognized(spark):
    text = (
        '{"execution\\u005fprice": 1.00499999999999999999, "\\u0065xecution_id": 1.10}'
    )
    (row,) = decode_payloads(spark, EXECUTION, [text])
    assert (row.execution_price, row.execution_id) == (1, "1.10")


def test_alert_timestamps_are_truncated_to_milliseconds_or_null_if_invalid(spark):
    payloads = [
        '{"event_time": "2025-03-09T02:30:00.123999999"}',
        '{"event_time": "soon"}',
    ]
    assert [
        (row.event_time, row.reason) for row in decode_payloads(spark, ALERT, payloads)
    ] == [
        (datetime(2025, 3, 9, 2, 30, 0, 123000), None),
        (None, None),
    ]


def test_requests_require_four_string_fields(spark):
    expected = {
        '{"alert_id": "", "severity": "x", "message": "1", "security_id": "A", "more": 1}': None,
        '{"alert_id": 1, "severity": null, "message": "", "security_id": ""}': "alert_id,severity",
        '{"alert_id": "true", "severity": "{", "message": {"k":1,"k":2}, "security_id": 1e999}': (
            "message,security_id"
        ),
        "[]": "alert_id,severity,message,security_id",
    }
    requests = [
        {"request_id": 1, "body": body, "received_at": OPENING_TIME}
        for body in expected
    ]
    rows = decode_requests(
        make_dataframe(spark, "notification_requests", requests)
    ).collect()
    assert {row.body: row.bad_fields for row in rows} == expected


@pytest.mark.parametrize("record", MARKET_FEEDS, ids=lambda record: record.table)
def test_published_messages_round_trip_in_offset_order(spark, harsh, tmp_path, record):
    df = load(spark, harsh, record.table)
    topic = FolderLog(str(tmp_path))
    for _ in range(2):
        publish(df, record, topic, "backfill")
    assert_same_rows(
        readable(decode(topic.read(spark), record), record).collect(), df.collect()
    )
    files = sorted(Path(topic.path).glob("*/*.parquet"))
    offsets = [
        n for file in files for n in pq.read_table(file)["msg_offset"].to_pylist()
    ]
    assert offsets == sorted(offsets)


def test_published_messages_include_key_id_and_timestamp(spark, harsh):
    expected = [
        (
            record.table,
            row.msg_offset,
            row.security_id,
            row[record.id_column],
            row[record.time_column]
            and row[record.time_column].isoformat(timespec="milliseconds"),
        )
        for record in MARKET_FEEDS
        for row in load(spark, harsh, record.table).collect()
    ]
    assert_same_rows(
        publish_market_messages(spark, harsh).drop("payload").collect(), expected
    )
