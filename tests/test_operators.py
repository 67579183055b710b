"""Compare the distributed operators with plain Python reference implementations."""

import random
from collections import Counter, defaultdict, deque
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapewatch.functions.times import MILLISECOND
from tapewatch.operators import overlap
from tapewatch.operators.as_of import AsOfJoinSpec, as_of_join
from tapewatch.operators.components import with_components
from tapewatch.operators.cooldown import (
    WAIT_SCHEMA,
    aggregate_arrival_instants,
    propagate_cooldowns,
    select_passed_alerts,
)
from tapewatch.operators.interval_join import interval_join
from tapewatch.operators.ordered import (
    assign_row_numbers,
    offset_blocks,
    over_preceding,
    over_following,
    running,
    cumulative,
)
from tapewatch.plans.coordination import find_spike_groups
from tapewatch.plans.triage import compute_read_delays
from tapewatch.sources.tables import empty_dataframe
from tapewatch.streaming.settings import overridden
from tests.compare import assert_same_rows
from tests.rows import alert, at, make_dataframe

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
events = st.lists(
    st.tuples(st.sampled_from(["A", "A", "B", None]), st.none() | st.integers(-40, 40)),
    min_size=20,
    max_size=60,
)


def make_join_side(spark, name, rows, unit_ms):
    data = [(n, key, at(t and t * unit_ms)) for n, (key, t) in enumerate(rows)]
    return spark.createDataFrame(
        data, f"{name} int, key string, {name}_time timestamp_ntz"
    )


def find_match_candidates(probe, rows):
    """Return (time, index) for rows with the probe's join key. Null keys and times never match."""
    key, time = probe
    is_valid = key is not None and time is not None
    return [
        (t, n)
        for n, (k, t) in enumerate(rows)
        if is_valid and k == key and t is not None
    ]


@few_examples
@given(events, events, st.integers(0, 9), st.integers(0, 9))
def test_interval_join_matches_naive_range_join(spark, left, right, before, after):
    joined_df = interval_join(
        make_join_side(spark, "l", left, 1),
        make_join_side(spark, "r", right, 1),
        key="key",
        left_time="l_time",
        right_time="r_time",
        before=before * MILLISECOND,
        after=after * MILLISECOND,
        how="left",
    )
    expected = []
    for index, probe in enumerate(left):
        matches = [
            n
            for t, n in find_match_candidates(probe, right)
            if -before <= t - probe[1] <= after
        ]
        expected += [(index, n) for n in matches or [None]]
    assert_same_rows(joined_df.select("l", "r").collect(), expected)


@few_examples
@given(events, events)
def test_as_of_join_finds_previous_and_next_rows_across_blocks(spark, probes, facts):
    sides = make_join_side(spark, "p", probes, 7_500), make_join_side(
        spark, "f", facts, 7_500
    )
    joined_df = as_of_join(*sides, AsOfJoinSpec("key", "p_time", ["f_time", "f"]))
    expected = []
    for index, probe in enumerate(probes):
        candidates = find_match_candidates(probe, facts)
        earlier = max(
            (fact for fact in candidates if fact[0] <= probe[1]), default=(None, None)
        )
        later = min(
            (fact for fact in candidates if fact[0] > probe[1]), default=(None, None)
        )
        expected.append((index, earlier[1], later[1]))
    assert_same_rows(joined_df.select("p", "previous.f", "next.f").collect(), expected)


@few_examples
@given(
    st.dictionaries(st.integers(-(2**63), 2**63 - 1), st.integers(-9, 9), min_size=20)
)
def test_running_aggregates_match_global_window(spark, values):
    df = spark.createDataFrame(list(values.items()), "n long, value long")
    value = F.col("value")
    result_df = running(
        df,
        blocks=offset_blocks("n"),
        order=["n"],
        total=cumulative(F.sum, value),
        top=over_preceding(F.max, value),
        low=over_following(F.min, value),
    )
    series = [values[n] for n in sorted(values)]
    expected = [
        (
            sum(series[: i + 1]),
            max(series[:i], default=None),
            min(series[i + 1 :], default=None),
        )
        for i in range(len(series))
    ]
    assert [tuple(row)[2:] for row in result_df.orderBy("n").collect()] == expected


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5000).select(
        (F.col("id") % 3 == 0).alias("lead"), F.col("id") % 700
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df, total = assign_row_numbers(
            df.toDF("lead", "rest"), ["lead", "rest"], "place"
        )
    actual = numbered_df.orderBy("place").collect()
    assert numbered_df.rdd.getNumPartitions() > 1 and total == 5000
    assert [row.place for row in actual] == list(range(1, 5001))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in actual)


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark):
    duplicates_df = spark.range(4000, numPartitions=8).selectExpr(
        "string(id < 0) AS same"
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df, _ = assign_row_numbers(duplicates_df, ["same"], "place")
    assert [row.place for row in numbered_df.collect()] == list(range(1, 4001))
    assert numbered_df.select(F.spark_partition_id()).distinct().count() >= 4


def test_cooldown_matches_sequential_reference_across_batches(spark):
    rng, cooldown_ms = random.Random(1), 10
    spans = {"dense": 2_500, "sparse": 60_000}
    arrivals = sorted((rng.randrange(spans[name]), name) for name in [*spans] * 1500)
    rows = [
        alert(str(offset), name) | {"msg_offset": offset, "arrived_at": at(ms)}
        for offset, (ms, name) in enumerate(arrivals)
    ]

    expected = []
    cooldown_ends = defaultdict(int)
    suppressed_counts = Counter()
    for offset, (ms, name) in enumerate(arrivals):
        if ms < cooldown_ends[name]:
            suppressed_counts[name] += 1
        else:
            expected.append((offset, suppressed_counts.pop(name, 0)))
            cooldown_ends[name] = ms + cooldown_ms

    passed, state_df, cooldown = (
        [],
        empty_dataframe(spark, WAIT_SCHEMA),
        cooldown_ms * MILLISECOND,
    )
    for batch in (rows[:701], rows[701:703], [], rows[703:]):
        instants_df = aggregate_arrival_instants(
            make_dataframe(spark, "fraud_alerts", batch), cooldown
        )
        state_df = spark.createDataFrame(
            propagate_cooldowns(instants_df, state_df, cooldown).collect(), WAIT_SCHEMA
        )
        passed += select_passed_alerts(instants_df, state_df, cooldown).collect()
    assert_same_rows([(row.msg_offset, row.held_before) for row in passed], expected)


def test_read_delays_match_queue_simulation(spark):
    rng = random.Random(2)
    arrivals = [
        rng.choice([0, 15_000, 200_000, rng.randrange(600_000)]) for _ in range(90)
    ]
    rows = [alert("a") | {"arrived_at": at(ms)} for ms in arrivals]
    queue = deque(sorted((ms, n) for n, ms in enumerate(arrivals)))
    expected = []
    poll_ms = 0
    while queue:
        poll_ms += 15_000
        for _ in range(4):
            if queue and queue[0][0] < poll_ms:
                ms, offset = queue.popleft()
                expected.append((offset, at(poll_ms), poll_ms - ms))
    assert_same_rows(
        compute_read_delays(make_dataframe(spark, "fraud_alerts", rows), 4).collect(),
        expected,
    )


def random_sets(seed: int) -> dict[str, set[int]]:
    """Generate sets of widely varying size, with some duplicates and two items in nearly all."""
    rng = random.Random(seed)
    sets = {
        f"S{n:02d}": {
            -1,
            -2,
            *rng.sample(range(n, n + 40), rng.choice([1, 2, 4, 8, 20])),
        }
        for n in range(60)
    }
    duplicates = {f"T{n}": {500, 501, 502} for n in range(4)} | {
        "U0": {600, 601},
        "U1": {600, 601},
    }
    return sets | duplicates | {f"COPY{n}": sets[f"S{n % 3:02d}"] for n in range(6)}


def find_similar_pairs(sets, min_shared, min_jaccard):
    return [
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a] & sets[b])
        >= max(min_shared, min_jaccard * len(sets[a] | sets[b]))
    ]


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard"), [(3, Fraction(1, 5)), (1, Fraction(1, 2))]
)
def test_overlapping_pairs_match_brute_force(
    spark, monkeypatch, min_shared, min_jaccard
):
    monkeypatch.setattr(overlap, "_SETS_PER_TILE", 4)
    sets = random_sets(3)
    members = [(name, item) for name, items in sets.items() for item in items]
    members = spark.createDataFrame(members, "name string, item int")
    actual = overlap.find_overlapping_pairs(members, min_shared, min_jaccard).collect()
    assert_same_rows(
        map(sorted, actual), find_similar_pairs(sets, min_shared, min_jaccard)
    )


def test_candidate_generation_prunes_most_dissimilar_pairs(spark, monkeypatch):
    counts = []
    original_candidates = overlap._candidates

    def spy_on_candidates(*args):
        counts.append(original_candidates(*args).count())
        return original_candidates(*args)

    monkeypatch.setattr(overlap, "_candidates", spy_on_candidates)
    rng = random.Random(8)
    members = [
        (str(name), item) for name in range(500) for item in rng.sample(range(600), 30)
    ]
    members = spark.createDataFrame(members, "name string, item int")
    assert overlap.find_overlapping_pairs(members, 3, Fraction(1, 5)).isEmpty()
    assert counts[0] < 0.01 * 500 * 499 / 2


def test_spike_groups_match_brute_force(spark):
    sets = random_sets(4)
    degrees = Counter()
    groups = {}
    for a, b in find_similar_pairs(sets, 3, Fraction(2, 5)):
        degrees.update((a, b))
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(merged, merged))
    spikes = [
        alert("v", name, kind="VOLUME_SPIKE", ms=t) for name in sets for t in sets[name]
    ]
    result_df = find_spike_groups(
        make_dataframe(spark, "fraud_alerts", spikes * 2), min_jaccard=Fraction(2, 5)
    )
    expected = [
        (name, degrees[name], min(group), len(group)) for name, group in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)


def test_connected_components_span_long_chains(spark):
    edges_df = spark.range(599).filter("id != 299").selectExpr("id AS a", "id + 1 AS b")
    labelled_df = with_components(spark.range(601), "id", edges_df)
    stats_df = labelled_df.groupBy("component").agg(
        F.min("id"), F.max("id"), F.count("*")
    )
    actual = sorted(row[1:] for row in stats_df.collect())
    assert actual == [(0, 299, 300), (300, 599, 300), (600, 600, 1)]
