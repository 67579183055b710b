"""Queries that run each operator with production settings on the full tables of a corpus directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.llm.chat import format_as_trees, decode_trees
from tapewatch.llm.chat_template import read_vocabulary
from tapewatch.llm.corpus import is_held_out, load
from tapewatch.llm.decontamination import find_contamination
from tapewatch.llm.jaccard import find_similarity_classes
from tapewatch.llm.language import identify_languages, extract_language_signals
from tapewatch.llm.language_profiles import fit_language_profiles
from tapewatch.llm.licenses import scan_licenses
from tapewatch.llm.mixing import mix_sources
from tapewatch.llm.quality import fit_quality_model, score_quality
from tapewatch.llm.toxicity import fit_toxicity_model, score_toxicity
from tapewatch.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(load(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every page and document; each row has a ``page_id`` or a ``doc_id``.

    Documents have no markup or URL. Language profiles are trained on their ``lang`` labels,
    excluding the held-out fold.
    """
    docs, pages = (load(spark, data_dir, name) for name in ("documents", "pages"))
    combined = extract_language_signals(pages).unionByName(
        docs.select("doc_id", "text"), allowMissingColumns=True
    )
    profiles = fit_language_profiles(docs.filter(~is_held_out()))
    return identify_languages(combined, profiles, ids=("doc_id", "page_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the corpus itself, without labels."""
    docs = load(spark, data_dir, "documents")
    return score_quality(docs, fit_quality_model(docs))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at 75% Jaccard similarity of 5-word shingles."""
    return find_similarity_classes(load(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether each page is allowed, using ``URL_RULES`` and trust propagated from them."""
    return classify_urls(load(spark, data_dir, "pages"), URL_RULES)


def chat_digests(
    conversations: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip conversations through the tree format and hash the decoded turns and loss text.

    The vocabulary is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    vocabulary = read_vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    return decode_trees(format_as_trees(conversations, vocabulary), vocabulary).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark items and a digest of the matched item ids."""
    docs, benchmark = (
        load(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out fold's labels."""
    docs, labels = (load(spark, data_dir, name) for name in ("documents", "labels"))
    model = fit_toxicity_model(docs, labels.filter(~is_held_out()))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.col("toxic").cast("int").alias("predicted"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's governing licence and all licences it mentions."""
    return scan_licenses(load(spark, data_dir, "documents")).select(
        "doc_id",
        "license",
        "category",
        "dice",
        F.array_join("licenses", ",").alias("licenses"),
        F.size("matches").alias("n_matches"),
    )
