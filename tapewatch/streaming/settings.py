"""Spark configuration applied when starting streaming queries."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from tapewatch.workspace import is_single_machine

# Unless overridden in the Spark session: keep state on disk rather than on the heap, merge session
# windows before the shuffle to reduce a hot key to a few rows, and write small results to few files.
_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# This rule prunes the tick source from the plan of a micro-batch with no ticks. That changes column
# nullability and therefore the state schema, which must be stable to resume from a checkpoint.
_EXCLUDED_RULES_KEY = "spark.sql.optimizer.excludedRules"
_PROPAGATE_EMPTY_RELATION_RULE = (
    "org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation"
)


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def stream_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply streaming settings temporarily. A query copies them at startup, so restoring is safe."""
    defaults = dict(_DEFAULTS)
    if is_single_machine(spark):
        # State partitions are never coalesced, and Spark's default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    settings = {
        key: spark.conf.get(key, None) or value for key, value in defaults.items()
    }
    excluded_rules = filter(
        None,
        [spark.conf.get(_EXCLUDED_RULES_KEY, None), _PROPAGATE_EMPTY_RELATION_RULE],
    )
    return overridden(spark, settings | {_EXCLUDED_RULES_KEY: ",".join(excluded_rules)})
