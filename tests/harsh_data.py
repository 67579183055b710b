"""Generate small random tables of edge cases. All data is synthetic, including malformed payloads.

Timestamps are coarse-grained, so ties and exact boundary values are common. They cluster around the
epoch, a midnight and a daylight saving gap. Offsets start negative and have very large gaps. The
data is skewed, with a third of the rows in one security, and any payload field can be null.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tapewatch.schemas import ALERT, EXECUTION, QUOTE, TABLE_SCHEMAS, RecordType
from tests.rows import arrow_table, payload

_BASE_TIMES = [datetime(1970, 1, 1), datetime(2025, 3, 9), datetime(2025, 3, 9, 2, 30)]
_SECURITIES = ["HOT"] * 5 + [
    "AAA",
    "AAA",
    "BBB",
    "aaa",
    " AAA",
    "",
    "ＡAA",
    "😀",
    "straße",
    "None",
]
_PRICES = ["100.00"] * 8 + [
    "99.99",
    "100.01",
    "101.00",
    "103.00",
    "104.50",
    "1.01",
    "0",
    "-5",
]
_FRAUD_TYPES = (
    ["PRICE_DEVIATION"] * 3 + ["NO_RECENT_QUOTE", "VOLUME_SPIKE"] * 2 + ["", "ｚ", "😀"]
)
_SEVERITIES = ["HIGH"] * 4 + ["MEDIUM"] * 3 + ["high", "HIGH ", "CRITICAL"]
_MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "{}",
    "[]",
    "null",
    "7",
    '"text"',
    "{oops",
    '{"a": 1} tail',
    "{'a': 1}",
]
_EDGE_CASE_VALUES = [
    "n/a",
    "12.345",
    1e12,
    True,
    [1],
    {"a": 1},
    "",
    "2025-02-30T00:00:00",
    17,
]


class _DataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.04 else value

    def moment(self, wide: bool = False) -> datetime:
        steps = (
            [(5_000, 200), (15_000, 8)]
            if wide
            else [(50, 30), (50, 30), (500, 60), (1, 101)]
        )
        step_ms, max_steps = self.choice(steps)
        return self.choice(_BASE_TIMES) + timedelta(
            milliseconds=step_ms * self.randint(-max_steps, max_steps)
        )

    def record(self, **fields) -> dict:
        return {name: self.maybe(value) for name, value in fields.items()}

    def quote(self) -> dict:
        bid = Decimal(self.choice(_PRICES))
        return self.record(
            quote_id=self.choice(
                ["", f"q{self.randrange(900)}", f"r{self.randrange(900)}"]
            ),
            security_id=self.choice(_SECURITIES),
            bid_price=bid,
            ask_price=bid
            + Decimal(self.choice(["0.00", "0.00", "0.01", "0.02", "-0.01"])),
            quote_time=self.moment(wide=self.random() < 0.6),
        )

    def execution(self) -> dict:
        return self.record(
            execution_id=f"e{self.randrange(40)}",
            security_id=self.choice([*_SECURITIES, "UNQUOTED", "STRASSE"]),
            execution_price=Decimal(self.choice([*_PRICES, "99999999.99"])),
            execution_time=self.moment(),
        )

    def alert(self) -> dict:
        return self.record(
            event_id=self.choice(["", "same", *[f"a{self.randrange(300)}"] * 4]),
            security_id=self.choice(_SECURITIES),
            fraud_type=self.choice(_FRAUD_TYPES),
            severity=self.choice(_SEVERITIES),
            details=self.choice(["", 'a "quoted"\nline', "100%s", "価格"]),
            event_time=self.moment(wide=True),
        )

    def notification(self) -> dict:
        return {
            "alert_id": f"n{self.randrange(150)}",
            "severity": self.choice(_SEVERITIES),
            "message": self.choice(["", "m", "%d\n"]),
            "security_id": self.choice(_SECURITIES),
        }

    def log(self, records: list[dict], time_col: str) -> list[dict]:
        """Return the records in arrival order with offsets, duplicating some of them."""
        arrivals = []
        for record in records + self.sample(records, len(records) // 10):
            delay = timedelta(
                milliseconds=self.choice([0] * 6 + [-1000, 5_000, 5_001, 40_000])
            )
            arrivals.append(
                record | {"arrived_at": (record[time_col] or self.moment()) + delay}
            )
        offset, rows = -(2**45), []
        for row in sorted(arrivals, key=lambda row: row["arrived_at"]):
            offset += self.choice([1] * 80 + [2**21] * 8 + [2**43])
            rows.append({"msg_offset": offset} | row)
        return rows

    def text_of(self, record: dict) -> str | None:
        if self.random() < 0.05:
            return self.choice(_MALFORMED_PAYLOADS)
        if self.random() < 0.1:
            record = record | {
                self.choice(list(record)): self.choice(_EDGE_CASE_VALUES)
            }
        return payload(record)


def _make_pattern_rows(gen: _DataGenerator, record_type: RecordType) -> list[dict]:
    """Build patterns unlikely to occur at random: a quote flood and chained overlapping spikes."""
    if record_type == QUOTE:
        flood_fields = {"security_id": "FLOOD", "quote_time": _BASE_TIMES[0]}
        return [gen.quote() | flood_fields for _ in range(30)]
    spikes = [
        (f"R{n}", _BASE_TIMES[1] + timedelta(minutes=n + k))
        for n in range(5)
        for k in range(4)
    ]
    return [
        gen.alert()
        | {"security_id": security_id, "fraud_type": "VOLUME_SPIKE", "event_time": time}
        for security_id, time in spikes
        if record_type == ALERT
    ]


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    gen, tables = _DataGenerator(seed), {}
    for record_type, make_record, size in (
        (QUOTE, gen.quote, 2500),
        (EXECUTION, gen.execution, 1000),
        (ALERT, gen.alert, 1500),
    ):
        records = [make_record() for _ in range(size)] + _make_pattern_rows(
            gen, record_type
        )
        tables[record_type.table] = gen.log(records, record_type.time_column)
        corrected = [
            row | dict.fromkeys(record_type.price_columns, Decimal(1))
            for row in records[:20]
        ]
        raw_records = (
            corrected + records[20:40] + [make_record() for _ in range(size // 2)]
        )
        tables[record_type.raw_table] = [
            row
            | {"payload": gen.text_of({name: row[name] for name in record_type.fields})}
            for row in gen.log(raw_records, record_type.time_column)
        ]

    offsets = [row["msg_offset"] for row in tables[ALERT.raw_table]]
    commits = [
        ("triage", offsets[-1]),
        ("triage", offsets[300]),
        ("reset", 0),
        ("reset", None),
    ]
    commits += [("done", offsets[-1]), ("nearly", offsets[-3] + 1), ("early", -(2**60))]
    tables["reader_commits"] = [
        {
            "commit_id": n,
            "reader_group": group,
            "last_offset": offset,
            "committed_at": gen.moment(),
        }
        for n, (group, offset) in enumerate(commits)
    ]
    tables["notification_requests"] = [
        {
            "request_id": n,
            "body": gen.text_of(gen.notification()),
            "received_at": gen.moment(),
        }
        for n in range(200)
    ] + [
        {
            "request_id": 200,
            "body": json.dumps({"ALERT_ID": "n1"}),
            "received_at": gen.moment(),
        }
    ]
    entries = [
        gen.notification() | {"received_at": gen.choice(_BASE_TIMES)}
        for _ in range(100)
    ]
    tables["notification_ledger"] = entries + entries[:1] * 50
    attempts = [
        gen.notification()
        | {
            "attempt_id": n,
            "sent_at": gen.moment(),
            "security_id": gen.choice(["AAA", None]),
        }
        | {
            "status_code": gen.choice([200, 200, 201, 500, None]),
            "error_text": gen.maybe("down"),
        }
        for n in gen.sample(range(10**12), 300)
    ]
    tables["delivery_attempts"] = attempts + attempts[:30]
    tables["receiver_outages"] = [
        {
            "outage_id": n,
            "starts_at": (start := gen.moment(wide=True)),
            "ends_at": start + timedelta(seconds=gen.choice([-15, 0, 5, 15, 45])),
            "status_code": gen.choice([200, 201, 503, None]),
        }
        for n in range(30)
    ]
    execution_offsets = [row["msg_offset"] for row in tables[EXECUTION.table]] + [123]
    tables["execution_reviews"] = [
        {
            "review_id": n,
            "execution_offset": gen.choice(execution_offsets),
            "verdict": gen.choice(
                ["abusive", "benign", "benign", "unclear", "ABUSIVE", None]
            ),
            "reviewed_at": gen.moment(),
        }
        for n in range(600)
    ]
    return tables


def write(data_dir: Path, seed: int = 0) -> None:
    for name, rows in generate_tables(seed).items():
        random.Random(seed).shuffle(rows)
        pq.write_table(
            arrow_table(rows, TABLE_SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
