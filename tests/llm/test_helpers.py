"""Tests for word hashing, skew joins, scratch tables and logistic regression."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapewatch.llm import arrays, frames, linear
from tapewatch.llm.words import ALPHANUMERIC, NOT_SPACE, Words
from tapewatch.sources import files
from tapewatch.workspace import shared_folder
from tests.compare import assert_same_rows
from tests.llm.texts import documents, prose

WORD_PATTERNS = {NOT_SPACE: rb"[^\x20\x09-\x0D]+", ALPHANUMERIC: rb"[0-9a-z\x80-\xFF]+"}


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aaaaAb0éÉ\x00. \n", max_size=60), max_size=6),
    st.sampled_from(list(WORD_PATTERNS)),
)
def test_hashes_are_equal_iff_words_are_equal(texts, word_bytes):
    expected = [
        re.findall(WORD_PATTERNS[word_bytes], (t or "").encode().lower()) for t in texts
    ]
    words = Words(pa.array(texts, pa.string()), word_bytes)
    assert words.counts.tolist() == [len(row_tokens) for row_tokens in expected]
    tokens = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    variants = ["a" * pos + "b" + "a" * (40 - pos) for pos in range(41)]
    variants += [
        "12345678abcdefghABCDEFG!",
        "12345678abcdefg!abcdefgh",
        "abcdefgh12345678abcdefg!",
    ]
    assert len(set(Words(pa.array(variants), NOT_SPACE).hashes())) == len(variants)


def test_batch_slices_are_bounded_and_cover_all_rows():
    texts = pa.array([None, "x" * 2_000_000, "", *["y" * 100_000] * 20])
    chunks = [texts[batch_slice] for batch_slice in arrays.iter_batch_slices(texts)]
    assert pa.concat_arrays(chunks) == texts
    assert max(len(chunk) for chunk in chunks) <= 6


def test_filter_does_not_reevaluate_udf(spark, capsys):
    size = arrays.apply_text_udf(pc.binary_length, "text", "int").alias("size")
    spark.range(3).selectExpr("string(id) AS text").select(size).filter(
        "size > 0"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_skew_lookup_join_matches_inner_join_and_distributes_hot_key(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "HOT_KEYS", 2)
    key = (
        F.when(F.col("id") % 3 == 0, 0)
        .when(F.col("id") % 50 > 0, F.col("id") % 40)
        .alias("key")
    )
    df = spark.range(0, 900, 1, 6).select("id", key)
    lookup = frames.stored(df.filter("key < 30").groupBy("key").count())
    joined = frames.skew_lookup_join(df, lookup, ["key"], "count")
    assert_same_rows(joined.collect(), df.join(lookup, "key").collect())
    rows = joined.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows if row.key == 0}) == 6


def test_salted_join_matches_inner_join(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_LANE", 20)
    left = spark.range(600).selectExpr("id", "if(id % 3 = 0, 0, id % 40) AS key")
    right = spark.range(60).selectExpr("id AS other", "id % 30 AS key")
    joined = frames.salted_join(left, right, ["key"], "id")
    assert_same_rows(joined.collect(), left.join(right, "key").collect())


def test_scratch_cleanup_preserves_stored_tables(spark):
    before = set(files.list_folder(spark, shared_folder(spark)))
    with frames.scratch_tables(spark) as store:
        materialized = frames.stored(store(spark.range(3)))
    assert materialized.count() == 3
    assert len(set(files.list_folder(spark, shared_folder(spark))) - before) == 1


def test_sample_respects_limits_and_deduplicates(spark):
    def extract_word_features(texts):
        words = Words(texts, NOT_SPACE)
        return linear.Features(words.rows, words.lengths, np.ones(len(words.rows)))

    docs = documents(spark, [(n, prose(min(n, 30), 10)) for n in range(90)])
    candidates = docs.select(linear.lot()).distinct()
    for max_texts, max_features, expected in [
        (100, 10_000, 31),
        (7, 10_000, 7),
        (100, 55, 5),
    ]:
        limits = linear.SampleLimits(max_texts, max_features)
        sample = linear.draw_sample(
            docs, candidates, extract_word_features, limits, frames.stored
        )
        assert sample.count() == expected


@pytest.mark.parametrize("lasso", [None, 2.0])
def test_logistic_regression_converges_to_optimum(spark, lasso):
    features = np.random.default_rng(1).random((400, 4))
    targets = linear.sigmoid(features @ [4, 2, 0, -3] - 1)
    rows = zip(range(400), targets.tolist(), [[0, 1, 2, 3]] * 400, features.tolist())
    schema = "lot long, target double, columns array<int>, values array<float>"
    sample = spark.createDataFrame(rows, schema)
    masses = linear.compute_feature_masses(sample)
    assert np.array(sorted(masses.collect()))[:, 2] == pytest.approx(targets @ features)
    model = linear.fit_logistic(sample, masses, prior=0.27, ridge=1e-6, lasso=lasso)
    weights = model.dense_weights(4)
    if lasso is None:
        assert weights == pytest.approx([4, 2, 0, -3], abs=0.05)
    else:
        gradient = (
            linear.sigmoid(features @ weights + model.bias) - targets
        ) @ features + lasso
        assert model.columns.tolist() == [0, 1]
        assert gradient[:2] == pytest.approx(0, abs=0.1) and (gradient[2:] > 0).all()
