"""Tests for corpus queries (reference SQL, empty tables) and the pipeline (synthetic bad records)."""

import pytest

import corpus_pipeline
from tapewatch.llm import queries, queries_sql
from tapewatch.llm.corpus import load
from tapewatch.llm.fingerprints import fingerprint_documents
from tapewatch.llm.frames import stored
from tests.compare import assert_matches_sql
from tests.llm.test_classifiers import abusive, make_junk_text
from tests.llm.texts import (
    replace_random_words,
    prose,
    with_clashing_columns,
    write_corpus,
)

EXACT_MATCH_QUERIES = {
    "near_duplicate_classes": (queries_sql.NEAR_DUPLICATE_CLASSES, ["*"]),
    "benchmark_contamination": (queries_sql.BENCHMARK_CONTAMINATION, ["*"]),
    "url_verdicts": (queries_sql.URL_RULE_MATCHES, ["page_id", "host", "path", "rule"]),
}


def chat_digests(spark, data_dir):
    return queries.chat_digests(load(spark, data_dir, "conversations"))


def fingerprints(spark, data_dir):
    return fingerprint_documents(load(spark, data_dir, "documents"))


@pytest.mark.parametrize("name", EXACT_MATCH_QUERIES)
def test_matches_reference_sql(spark, sample_data, name):
    sql, columns = EXACT_MATCH_QUERIES[name]
    assert_matches_sql(
        getattr(queries, name)(spark, sample_data).select(columns), sql, sample_data
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.languages,
        queries.quality_scores,
        fingerprints,
        queries.near_duplicate_classes,
        queries.url_verdicts,
        chat_digests,
        queries.benchmark_contamination,
        queries.toxicity_scores,
        queries.document_licenses,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_produce_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", [queries.source_mix, fingerprints])
def test_mixing_and_fingerprints_avoid_python_udfs_and_cross_joins(
    spark, sample_data, capsys, query
):
    query(spark, sample_data).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    benchmark_text = prose(9_000, 30)
    expected_drops = {
        "toxicity": {n: abusive(n) for n in range(300, 345)},
        "quality": {n: make_junk_text(n) for n in range(400, 440)}
        | {440: None, 441: ""},
        "near_duplicates": {
            500: prose(1),
            501: replace_random_words(prose(2), 1, 0),
            None: prose(3),
        },
        "decontamination": {600: f"{prose(600)} {benchmark_text}"},
    }
    texts = {n: prose(n) for n in range(250)}
    for cases in expected_drops.values():
        texts |= cases
    rows = [
        (n, text, "en", [None, "web", "web"][(n or 0) % 3]) for n, text in texts.items()
    ]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])

    docs, remaining_ids = with_clashing_columns(
        load(spark, data_dir, "documents")
    ), set(texts)
    *filters, (_, mix) = corpus_pipeline.STAGES
    assert [name for name, _ in filters] == list(expected_drops)
    for name, stage in filters:
        columns, docs = docs.columns, stored(stage(spark, docs, data_dir))
        remaining_ids -= set(expected_drops[name])
        assert docs.columns == columns
        assert {row.doc_id for row in docs.collect()} == remaining_ids

    mixed = [(row.doc_id, row.text) for row in mix(spark, docs, data_dir).collect()]
    assert 200 < len(mixed) < 300 and set(mixed) < {
        (n, texts[n]) for n in remaining_ids
    }
    assert mixed == [
        (row.doc_id, row.text) for row in corpus_pipeline.run(spark, data_dir).collect()
    ]
