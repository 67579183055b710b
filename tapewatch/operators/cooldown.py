"""Throttle alerts per security: emit one alert, then suppress the rest until its cooldown expires.

Whether an alert passes depends on the last one that passed, so a security's alerts are inherently
sequential. To avoid processing a hot security in a single task, time is split into blocks and the
cooldown is applied in three steps:

1. In parallel, summarize each block as a mapping from incoming to outgoing cooldown state.
2. Scan each security's summaries in order to determine the incoming state of every block.
3. In parallel, apply the cooldown within each block, starting from its incoming state.

Alerts are pre-aggregated by timestamp, so the log's clock resolution bounds a block's size.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from tapewatch.functions.times import floor_div, from_micros, to_micros
from tapewatch.schemas import LONG, TEXT, columns

# A security's cooldown state at the start of a block. A null block marks the state after all
# alerts processed so far.
WAIT_SCHEMA = columns(security_id=TEXT, block=LONG, wait_until=LONG, held=LONG)

_LONG_ARRAY = ArrayType(LONG)
_SUMMARY_SCHEMA = columns(
    security_id=TEXT,
    block=LONG,
    alerts=LONG,
    open_by=_LONG_ARRAY,
    wait_after=_LONG_ARRAY,
    held_after=_LONG_ARRAY,
)
_PASSED_ALERT_SCHEMA = columns(
    msg_offset=LONG, event_id=TEXT, security_id=TEXT, instant=LONG, held_before=LONG
)
_COOLDOWNS_PER_BLOCK = 60
_NO_WAIT = -(2**63)


def aggregate_arrival_instants(alerts: DataFrame, cooldown: int) -> DataFrame:
    """Return the alert count and the first alert for each security and arrival timestamp."""
    return (
        alerts.groupBy(to_micros("arrived_at").alias("instant"), "security_id")
        .agg(
            F.count("*").alias("alerts"),
            F.min("msg_offset").alias("msg_offset"),
            F.min_by("event_id", "msg_offset").alias("event_id"),
        )
        .withColumn(
            "block", floor_div(F.col("instant"), _COOLDOWNS_PER_BLOCK * cooldown)
        )
    )


def propagate_cooldowns(
    instants: DataFrame, previous_states: DataFrame, cooldown: int
) -> DataFrame:
    """Compute each block's incoming cooldown state and each security's final state (steps 1 and 2).

    ``previous_states`` is this function's output for the preceding alerts.
    """

    def summarize(block: pa.Table) -> pa.Table:
        return _summarize_block(block, cooldown)

    summaries = (
        instants.select("security_id", "block", "instant", "alerts")
        .groupBy("security_id", "block")
        .applyInArrow(summarize, _SUMMARY_SCHEMA)
    )
    return (
        previous_states.where(F.col("block").isNull())
        .unionByName(summaries, allowMissingColumns=True)
        .repartition("security_id")
        .sortWithinPartitions("security_id", "block")
        .mapInArrow(
            partial(_scan_block_summaries, schema=to_arrow_schema(WAIT_SCHEMA)),
            WAIT_SCHEMA,
        )
    )


def select_passed_alerts(
    instants: DataFrame, states: DataFrame, cooldown: int
) -> DataFrame:
    """Return the alerts that pass, each with the count suppressed since the previous one (step 3)."""

    def apply_cooldown(block: pa.Table, state: pa.Table) -> pa.Table:
        return _apply_block_cooldown(
            block, state["wait_until"][0].as_py(), state["held"][0].as_py(), cooldown
        )

    block_states = states.where(F.col("block").isNotNull()).groupBy(
        "security_id", "block"
    )
    passed = (
        instants.groupBy("security_id", "block")
        .cogroup(block_states)
        .applyInArrow(apply_cooldown, _PASSED_ALERT_SCHEMA)
    )
    arrived_at = from_micros(F.col("instant")).alias("arrived_at")
    return passed.select(
        "msg_offset", "event_id", "security_id", arrived_at, "held_before"
    )


def _build_block_timeline(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sort indices, sorted timestamps and cumulative alert counts starting at 0."""
    instants = block["instant"].to_numpy()
    sort_indices = np.argsort(instants)
    return (
        sort_indices,
        instants[sort_indices],
        np.append(0, np.cumsum(block["alerts"].to_numpy()[sort_indices])),
    )


def _summarize_block(block: pa.Table, cooldown: int) -> pa.Table:
    """Summarize a block as a step function from incoming to outgoing cooldown state.

    An incoming cooldown maps to ``wait_after[i]`` for the first ``open_by[i]`` at or after its expiry.
    """
    _, instants, alerts_before = _build_block_timeline(block)
    size = len(instants)
    next_passed = np.searchsorted(instants, instants + cooldown)
    last_passed = np.where(next_passed < size, next_passed, np.arange(size))
    for _ in range(_COOLDOWNS_PER_BLOCK.bit_length()):
        last_passed = last_passed[last_passed]
    step_ends = np.append(np.flatnonzero(np.diff(last_passed)), size - 1)
    last_passed_by_step = last_passed[step_ends]
    return pa.table(
        {
            "security_id": block["security_id"][:1],
            "block": block["block"][:1],
            "alerts": alerts_before[-1:],
            "open_by": [instants[step_ends]],
            "wait_after": [instants[last_passed_by_step] + cooldown],
            "held_after": [alerts_before[-1] - alerts_before[last_passed_by_step] - 1],
        }
    )


def _scan_block_summaries(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for security_id, blocks in groupby(rows, itemgetter("security_id")):
        state = {"security_id": security_id, "wait_until": _NO_WAIT, "held": 0}
        block_states = []
        for block in blocks:
            if block["block"] is None:
                state.update(wait_until=block["wait_until"], held=block["held"])
                continue
            block_states.append(state | {"block": block["block"]})
            step = bisect_left(block["open_by"], state["wait_until"])
            if step < len(block["open_by"]):
                state.update(
                    wait_until=block["wait_after"][step], held=block["held_after"][step]
                )
            else:
                state["held"] += block["alerts"]
        yield pa.RecordBatch.from_pylist([*block_states, state], schema)


def _apply_block_cooldown(
    block: pa.Table, cooldown_end: int, suppressed_count: int, cooldown: int
) -> pa.Table:
    sort_indices, instants, alerts_before = _build_block_timeline(block)
    passed_indices = []
    while (index := np.searchsorted(instants, cooldown_end)) < len(instants):
        passed_indices.append(index)
        cooldown_end = instants[index] + cooldown
    suppressed_before = (
        np.diff(alerts_before[passed_indices], prepend=-suppressed_count - 1) - 1
    )
    passed = block.select(["msg_offset", "event_id", "security_id", "instant"]).take(
        sort_indices[passed_indices]
    )
    return passed.append_column("held_before", pa.array(suppressed_before, pa.int64()))
