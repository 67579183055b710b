"""As-of joins that match each probe row to the facts nearest in time, without a range join.

Probes and facts with the same key are sorted together, one time block per task. If any block is
oversized, both sides are reduced to a few rows per timestamp and the results are joined back.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.times import floor_div, to_micros
from tapewatch.operators.ordered import (
    TIME_BLOCK,
    compute_block_totals,
    has_oversized_block,
    over_preceding,
    over_following,
    running,
    time_blocks,
)
from tapewatch.workspace import materialize


class AsOfJoinSpec(NamedTuple):
    """Columns of an as-of join. ``fact_order`` lists the fact timestamp, then any tiebreakers."""

    key: str
    probe_time: str
    fact_order: list[str]


def as_of_join(probes: DataFrame, facts: DataFrame, spec: AsOfJoinSpec) -> DataFrame:
    """Join each probe to the previous and next fact with the same key, with no time limit.

    ``previous`` is the last fact at or before the probe's time and ``next`` the first one after it,
    each as a struct, or null. The sort for a direction is skipped if its column isn't selected.

    The inputs are scanned twice: once for each block's size and boundary facts, and once for the
    lookup. The skew fallback preserves those facts, so the first pass is valid for either plan.
    """
    fact = F.col("_fact")
    blocks = time_blocks(F.col("_at"))
    order_cols = ["_at", "_is_probe"]
    aggs = {
        "previous": over_preceding(F.max, fact),
        "next": over_following(F.min, fact),
    }
    totals = materialize(
        compute_block_totals(
            _build_timeline(probes, facts, spec), ["_key"], blocks, **aggs
        )
    )

    def match_facts(timeline: DataFrame) -> DataFrame:
        return running(
            timeline,
            keys=["_key"],
            blocks=blocks,
            order=order_cols,
            totals=totals,
            **aggs
        )

    return _resolve_probes(
        probes, facts, spec, totals, match_facts, list(aggs), count=1, how="left"
    )


def join_nearest_facts(
    probes: DataFrame, facts: DataFrame, spec: AsOfJoinSpec, count: int, tolerance: int
) -> DataFrame:
    """Join each probe by key to up to ``count`` facts in each direction, within ``tolerance``.

    ``fact`` is the matched fact as a struct. ``place`` is -1 for the last fact at or before the
    probe's time and 1 for the first one after it. Each time block also receives the facts within
    ``tolerance`` of its boundaries and numbers its facts in order, so probes can look them up by
    index. ``fact_order`` must be unique.
    """
    event_time = F.col("_at")
    is_probe = F.col("_is_probe")
    offset = F.col("place")
    overlap = F.when(is_probe, 0).otherwise(tolerance)
    width = 6 * tolerance
    blocks = F.sequence(
        floor_div(event_time - overlap, width), floor_div(event_time + overlap, width)
    )
    block_window = (
        Window.partitionBy("_block", "_key")
        .orderBy("_at", "_is_probe", "_fact")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    index_window = Window.partitionBy("_block", "_key", "_number")
    offsets = F.lit([*range(-count, 0), *range(1, count + 1)])

    def match_facts(timeline: DataFrame) -> DataFrame:
        return (
            timeline.withColumn("_block", F.explode(blocks))
            .withColumn("_facts_so_far", F.count("_fact").over(block_window))
            .withColumn(
                "place", F.explode(F.when(is_probe, offsets).otherwise(F.lit([0])))
            )
            .withColumn(
                "_number", F.col("_facts_so_far") + offset + (offset < 0).cast("int")
            )
            .withColumn("fact", F.first("_fact", ignorenulls=True).over(index_window))
            .filter(
                F.abs(to_micros(F.col("fact")[spec.fact_order[0]]) - event_time)
                <= tolerance
            )
        )

    totals = compute_block_totals(
        _build_timeline(probes, facts, spec), ["_key"], time_blocks(event_time)
    )
    return _resolve_probes(
        probes, facts, spec, totals, match_facts, ["place", "fact"], count, how="inner"
    )


def _resolve_probes(
    probes: DataFrame,
    facts: DataFrame,
    spec: AsOfJoinSpec,
    totals: DataFrame,
    match_facts: Callable[[DataFrame], DataFrame],
    result_cols: list[str],
    count: int,
    how: str,
) -> DataFrame:
    if not has_oversized_block(totals):
        matches = match_facts(_build_timeline(probes, facts, spec))
        return matches.filter("_is_probe").select(*probes.columns, *result_cols)

    join_keys = [spec.key, spec.probe_time]
    reduced = _build_timeline(
        probes.select(join_keys).distinct(),
        _select_boundary_facts(facts, spec, count),
        spec,
    )
    matches = match_facts(reduced).filter("_is_probe").select(*join_keys, *result_cols)
    return probes.join(matches, join_keys, how).select(*probes.columns, *result_cols)


def _filter_joinable_facts(facts: DataFrame, spec: AsOfJoinSpec) -> DataFrame:
    return facts.filter(
        F.col(spec.key).isNotNull() & F.col(spec.fact_order[0]).isNotNull()
    )


def _select_boundary_facts(
    facts: DataFrame, spec: AsOfJoinSpec, count: int
) -> DataFrame:
    """Keep the first and last ``count`` facts per key and timestamp; the rest can never match.

    Spark also applies this window group limit before the shuffle.
    """
    facts = _filter_joinable_facts(facts, spec)
    timestamp_window = Window.partitionBy(spec.key, spec.fact_order[0])
    ranks = [
        F.row_number().over(timestamp_window.orderBy(*map(direction, spec.fact_order)))
        for direction in (F.asc, F.desc)
    ]
    first, last = [
        facts.withColumn("_rank", rank).filter(F.col("_rank") <= count)
        for rank in ranks
    ]
    return first.union(last).drop("_rank").distinct()


def _build_timeline(
    probes: DataFrame, facts: DataFrame, spec: AsOfJoinSpec
) -> DataFrame:
    """Union probes and facts into one timeline per key.

    Each fact is packed into a ``_fact`` struct with its ordering columns first.
    """
    value_cols = [
        name for name in facts.columns if name not in (spec.key, *spec.fact_order)
    ]
    fact_rows = _filter_joinable_facts(facts, spec).select(
        F.col(spec.key).alias("_key"),
        to_micros(spec.fact_order[0]).alias("_at"),
        F.lit(False).alias("_is_probe"),
        F.struct(*spec.fact_order, *value_cols).alias("_fact"),
    )
    # Probes with a null timestamp get a null key, which matches no fact, and a salted timestamp
    # that spreads them over a few thousand blocks to avoid skew.
    salted_time = F.pmod(F.xxhash64(*probes.columns), F.lit(4096)) * TIME_BLOCK
    probe_rows = probes.withColumns(
        {
            "_key": F.when(F.col(spec.probe_time).isNotNull(), F.col(spec.key)),
            "_at": F.coalesce(to_micros(spec.probe_time), salted_time),
            "_is_probe": F.lit(True),
        }
    )
    return probe_rows.unionByName(fact_rows, allowMissingColumns=True)
