"""Mix sources to target weights by Poisson resampling, using only Spark SQL.

Each source is upsampled or downsampled at the rate needed to reach its target share. The number of
copies of each document is drawn from a Poisson distribution with that rate as its mean. Sampling
is hash-based, so it needs no coordination and is deterministic across task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.workspace import broadcast_if_small, materialize

Weights = Mapping[str | None, float]


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``.

    Terms are computed in log space because the first ones underflow for a large mean.
    """

    def build_state(count: Column, log_pmf: Column, prev_cdf: Column) -> Column:
        cdf = prev_cdf + F.exp(log_pmf)
        return F.struct(
            count.alias("count"), log_pmf.alias("log_term"), cdf.alias("total")
        )

    def update_state(acc: Column, count: Column) -> Column:
        next_state = build_state(
            count, acc["log_term"] + F.log(mean / count), acc["total"]
        )
        return F.when(acc["total"] > probability, acc).otherwise(next_state)

    # The tail probability beyond this count is smaller than the spacing of doubles just below 1.
    max_count = F.ceil(mean + 9 * F.sqrt(mean) + 16).cast("int")
    initial_state = build_state(F.lit(0), -mean, F.lit(0.0))
    return F.aggregate(F.sequence(F.lit(1), max_count), initial_state, update_state)[
        "count"
    ]


def _source_weight(weights: Weights) -> Column:
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    weight_expr = F.when(F.col("source").isNull(), float(weights.get(None, 0)))
    for source, weight in weights.items():
        weight_expr = weight_expr.when(F.col("source") == source, float(weight))
    return weight_expr.otherwise(0.0)


def compute_source_rates(
    docs: DataFrame,
    weights: Weights | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the text ``size`` in bytes, ``target_share`` and sampling ``rate`` per ``source``.

    ``weights`` are normalised over the sources present; unlisted sources get zero weight. By
    default, a source's weight is its size to the power of 1 / ``temperature``. The mix is
    ``epochs`` times as large as the corpus. A null or empty text counts as one byte.
    """
    if temperature <= 0 or epochs < 0:
        raise ValueError("temperature must be positive and epochs not negative")
    size = F.sum(F.greatest(F.octet_length("text"), F.lit(1))).alias("size")
    weight = (
        F.pow("size", 1 / temperature) if weights is None else _source_weight(weights)
    )
    sources = materialize(docs.groupBy("source").agg(size).withColumn("weight", weight))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * float(epochs * (total_size or 0)) / F.col("size")
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents so that each source reaches its target share in expectation.

    Returns one row per copy, with all columns of ``docs`` plus a zero-based ``copy_no`` and a
    ``shuffle_key``; input columns with these two names are replaced. Rows are globally sorted by
    ``shuffle_key``. See ``compute_source_rates`` for the targets.

    Null is treated as its own source. Sampling hashes ``doc_id`` and ``text``, either of which may
    be null, so duplicate rows each get the same number of copies. Empty input gives empty output.
    """
    rates = compute_source_rates(docs, weights, temperature, epochs)
    rates = broadcast_if_small(rates.select(F.col("source").alias("rated"), "rate"))
    sample_hash = F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot")
    docs_with_rates = docs.select(
        F.struct("*").alias("doc"), "source", sample_hash
    ).join(rates, F.col("source").eqNullSafe(F.col("rated")))
    num_copies = poisson_quantile(
        F.shiftrightunsigned("lot", 11) / 2.0**53, F.col("rate")
    )
    resampled = docs_with_rates.select(
        "doc",
        "lot",
        F.posexplode(F.array_repeat(F.lit(0), num_copies)).alias("copy_no", "unused"),
    ).withColumn("shuffle_key", F.shiftrightunsigned(F.xxhash64("lot", "copy_no"), 1))

    # Keys are uniformly distributed, so equal-width range partitions balance without a sampling pass.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.shiftright(
        F.shiftright("shuffle_key", 31) * num_partitions, 32
    ).cast("int")
    shuffled = resampled.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("shuffle_key")
    doc_struct = F.col("doc").dropFields("copy_no", "shuffle_key").alias("doc")
    return shuffled.select(doc_struct, "copy_no", "shuffle_key").select(
        "doc.*", "copy_no", "shuffle_key"
    )
