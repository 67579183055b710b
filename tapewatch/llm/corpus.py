"""Schemas and helpers for the tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.sources.tables import table_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def row_key() -> Column:
    """Return a hash key that distinguishes documents even if ``doc_id`` is null or duplicated."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold. Always false for a null ``doc_id``."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return fold.eqNullSafe(0)
