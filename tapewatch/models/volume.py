"""Trading volume baselines and forecasts, estimated from each security's history."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapewatch.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    floor_div,
    from_micros,
    period_index,
)
from tapewatch.operators.rules import count_executions_per_window
from tapewatch.plans.activity import filter_complete_executions
from tapewatch.schemas import DOUBLE, EXECUTION, LONG, TEXT, TIME, columns
from tapewatch.sources.tables import load, empty_dataframe
from tapewatch.workspace import materialize

_FORECAST_SCHEMA = columns(
    security_id=TEXT, slot_start=TIME, actual_count=LONG, forecast=DOUBLE
)


def compute_ewma_baselines(
    executions: DataFrame, window_length: int = 10 * SECOND, alpha: float = 0.1
) -> DataFrame:
    """Compare each window's execution count with the EWMA of the security's earlier windows.

    The EWMA is sequential, but it runs over window counts, so rows per security are bounded by the
    time range regardless of volume. Counts are streamed in batches, never all held in memory.
    """

    def add_baseline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_security, last_ewma = None, np.nan
        for batch in batches:
            # Carry state across batches by prepending the last EWMA as that security's first count.
            securities = np.append(
                np.array([last_security], object), batch["security_id"]
            )
            group_ids = np.cumsum(np.append(True, securities[1:] != securities[:-1]))
            counts = pd.Series(np.append(last_ewma, batch["execution_count"]))
            ewma = (
                counts.groupby(group_ids)
                .ewm(alpha=alpha, adjust=False)
                .mean()
                .to_numpy()
            )
            yield batch.assign(
                baseline=np.where(np.diff(group_ids) == 0, ewma[:-1], np.nan)
            )
            last_security = securities[-1]
            last_ewma = ewma[-1]

    counts = count_executions_per_window(
        filter_complete_executions(executions), window_length
    )
    return (
        counts.repartition("security_id")
        .sortWithinPartitions("security_id", "window_no")
        .mapInPandas(
            add_baseline, StructType([*counts.schema, *columns(baseline=DOUBLE)])
        )
        .select(
            "security_id",
            from_micros(F.col("window_no") * window_length).alias("window_start"),
            "execution_count",
            "baseline",
            (F.col("execution_count") / F.col("baseline")).alias("surge"),
        )
    )


def adaptive_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 10-second counts of the stored executions with each security's EWMA baseline."""
    return compute_ewma_baselines(load(spark, data_dir, EXECUTION.table))


def forecast_latest_day(
    executions: DataFrame, slot_length: int = 10 * MINUTE
) -> DataFrame:
    """Return forecast and actual execution counts per security and slot on the latest arrival date.

    The forecast is the security's mean daily volume times the slot's share of market-wide volume,
    both from earlier dates. A single security's intraday profile is too noisy to use.
    """
    if DAY % slot_length or slot_length < MINUTE:
        raise ValueError("a slot must divide the day and last at least a minute")
    slot_no = F.col("slot_no")
    slots_per_day = DAY // slot_length
    counts = materialize(
        executions.where(F.col("security_id").isNotNull())
        .groupBy(
            period_index("arrived_at", slot_length).alias("slot_no"), "security_id"
        )
        .agg(
            F.count("*").alias("actual_count"),
            floor_div(slot_no, slots_per_day).alias("day"),
            F.pmod(slot_no, F.lit(slots_per_day)).alias("slot_of_day"),
        )
    )
    target_day, num_days = counts.agg(F.max("day"), F.count_distinct("day")).first()
    if num_days < 2:
        return empty_dataframe(executions.sparkSession, _FORECAST_SCHEMA)

    history = counts.where(F.col("day") < target_day)
    volume_by_slot = dict(
        history.groupBy("slot_of_day").agg(F.sum("actual_count")).collect()
    )
    market_volume = sum(volume_by_slot.values())
    slot_shares = [
        F.struct(
            F.lit(target_day * slots_per_day + slot_of_day).cast(LONG).alias("slot_no"),
            F.lit(volume / market_volume).alias("share"),
        )
        for slot_of_day, volume in sorted(volume_by_slot.items())
    ]
    return (
        history.groupBy("security_id")
        .agg((F.sum("actual_count") / (num_days - 1)).alias("daily_volume"))
        .select("*", F.inline(F.array(*slot_shares)))
        .join(
            counts.where(F.col("day") == target_day), ["security_id", "slot_no"], "left"
        )
        .select(
            "security_id",
            from_micros(slot_no * slot_length).alias("slot_start"),
            F.coalesce("actual_count", F.lit(0)).alias("actual_count"),
            (F.col("daily_volume") * F.col("share")).alias("forecast"),
        )
    )


def execution_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual 10-minute counts per security for the latest stored day."""
    return forecast_latest_day(load(spark, data_dir, EXECUTION.table))
