"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewatch.llm.corpus import TABLES

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_FUNCTION_WORDS = "the of and to in is".split()

# Column names that collide with the operators' own columns, plus one that needs quoting.
CLASHING_COLUMNS = """score keep toxic lot pattern row_key set set_id size copies component group doc rate
    rated copy_no shuffle_key place fingerprint matches license host path rule verdict turns own
    declared odd.name""".split()


def prose(seed: int, words: int = 80) -> str:
    rng, tokens = random.Random(str(seed)), []
    for pos in range(1, words + 1):
        word = "".join(rng.choices(_SYLLABLES, k=3))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else word
        tokens.append((word.title() if pos % 11 == 1 else word) + "." * (pos % 11 == 0))
    return " ".join(tokens)


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words with placeholder tokens."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.randrange(3)}"
    return " ".join(words)


LONG_TEXT = prose(-1, 120_000)

# Covers nulls, empty and very long texts, a duplicate row, and a duplicate ID with different texts.
EDGE_CASE_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n"),
    (-4, LONG_TEXT),
    (-5, "x" * 100_000),
    (-6, prose(-6)),
    (-6, prose(-6)),
    (-7, prose(-7)),
    (-7, prose(-8)),
    (None, prose(-9)),
    (None, None),
    (-10, "İstanbul ß 漢字 🙂\u00a0\x00"),
]


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named corpus schema. Omitted trailing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(TABLES[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), TABLES[name])


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, "documents", rows)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: F.lit("theirs") for name in CLASHING_COLUMNS if name not in rows.columns}
    )


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
