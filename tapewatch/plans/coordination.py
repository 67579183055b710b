"""Detect securities whose volume spikes repeatedly co-occur, a sign of coordinated trading."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.operators.components import symmetrize_edges, with_components
from tapewatch.operators.overlap import find_overlapping_pairs, group_identical_sets
from tapewatch.operators.rules import VOLUME_SPIKE
from tapewatch.schemas import ALERT
from tapewatch.sources.tables import load
from tapewatch.workspace import materialize


def find_spike_groups(
    alerts: DataFrame, min_overlap: int = 3, min_jaccard: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Return each linked security with its degree and connected component.

    Two securities are linked if they share at least ``min_overlap`` spike times and their sets of
    spike times have a Jaccard similarity of at least ``min_jaccard``. Securities with identical
    sets form a clique that is collapsed to one representative, so its pairs are counted without
    being generated.
    """
    spikes = materialize(
        alerts.filter(F.col("fraud_type") == VOLUME_SPIKE)
        .select(F.col("security_id").alias("name"), F.col("event_time").alias("item"))
        .dropna()
        .distinct()
    )
    securities = materialize(
        group_identical_sets(spikes).filter(F.col("size") >= min_overlap)
    )
    representatives = securities.filter(F.col("name") == F.col("leader")).select(
        "name", "twins"
    )
    edges = materialize(
        find_overlapping_pairs(
            spikes.join(representatives, "name", "left_semi"), min_overlap, min_jaccard
        )
    )
    neighbour_counts = (
        symmetrize_edges(edges)
        .join(representatives.withColumnRenamed("name", "neighbour"), "neighbour")
        .groupBy(F.col("vertex").alias("leader"))
        .agg(F.sum("twins").alias("partners"))
    )
    linked_securities = (
        securities.join(neighbour_counts, "leader", "left")
        .withColumn("links", F.col("twins") - 1 + F.coalesce("partners", F.lit(0)))
        .filter(F.col("links") > 0)
    )
    members = materialize(with_components(linked_securities, "leader", edges))
    components = members.groupBy("component").agg(
        F.min("name").alias("group_id"), F.count("*").alias("group_size")
    )
    return members.join(components, "component").select(
        F.col("name").alias("security_id"), "links", "group_id", "group_size"
    )


def co_spike_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group securities linked, directly or transitively, by co-occurring stored volume alerts."""
    return find_spike_groups(load(spark, data_dir, ALERT.table))
