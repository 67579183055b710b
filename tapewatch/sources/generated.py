"""Synthetic quotes for testing queries without a market feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.times import MILLISECOND, SECOND, from_micros
from tapewatch.schemas import PRICE

QUOTES_PER_SECOND = 5


def _quote_columns(
    row_id: Column, epoch_micros: Column, key_length: int, seed: int
) -> list[Column]:
    def hash_to_hex(salt: str, length: int) -> Column:
        digest = F.sha2(F.concat(F.lit(f"{seed}:{salt}:"), row_id.cast("string")), 256)
        return F.substring(digest, 1, length)

    cents = F.pmod(F.xxhash64(row_id, F.lit(seed)), F.lit(10_000)) + 100
    return [
        hash_to_hex("id", 8).alias("quote_id"),
        hash_to_hex("security", key_length).alias("security_id"),
        (cents * F.expr("0.01")).cast(PRICE).alias("bid_price"),
        ((cents + 2) * F.expr("0.01")).cast(PRICE).alias("ask_price"),
        from_micros(epoch_micros).alias("quote_time"),
    ]


def generate_quote_table(
    spark: SparkSession, num_rows: int = 1000, key_length: int = 1, seed: int = 0
) -> DataFrame:
    """Generate deterministic quotes with evenly spaced timestamps starting at the epoch."""
    epoch_micros = F.col("id") * (SECOND // QUOTES_PER_SECOND)
    return spark.range(num_rows).select(
        _quote_columns(F.col("id"), epoch_micros, key_length, seed)
    )


def generate_quote_stream(
    spark: SparkSession,
    rows_per_second: int = QUOTES_PER_SECOND,
    key_length: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Generate an unbounded stream of quotes timestamped with the current time."""
    rate_stream = (
        spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    )
    epoch_micros = F.unix_millis("timestamp") * MILLISECOND
    return rate_stream.select(
        _quote_columns(F.col("value"), epoch_micros, key_length, seed)
    )
