"""Read and write plain Parquet tables, with idempotent writes that survive retries and crashes.

Each table supports only one writer at a time.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapewatch.schemas import EXECUTION, QUOTE, TABLE_SCHEMAS
from tapewatch.sources import files
from tapewatch.workspace import cached

_ROWS_PER_BUCKET = 1_000_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a standard table from ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_market(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the market data tables as ``(executions, quotes)``."""
    return load(spark, data_dir, EXECUTION.table), load(spark, data_dir, QUOTE.table)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


def read_output(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Read the ``schema`` columns of an output table; return no rows if it does not exist yet."""
    if not files.exists(spark, table):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())


def append_once(
    rows: DataFrame, table: str, part: str, keep_empty: bool = True
) -> DataFrame:
    """Idempotently append ``rows`` as partition ``part``, and return the stored partition.

    The partition is committed with a single rename. If it already exists, ``rows`` is not
    evaluated, so a replay duplicates neither rows nor side effects. If ``keep_empty`` is false, an
    empty partition is discarded.
    """
    spark = rows.sparkSession
    target_path = f"{table}/part={part}"
    if not files.exists(spark, target_path):
        staging_dir = files.ScratchFolder(spark, table, "_draft-")
        rows.write.parquet(staging_dir.path)
        if (
            not keep_empty
            and spark.read.schema(rows.schema).parquet(staging_dir.path).isEmpty()
        ):
            staging_dir.discard()
            return empty_dataframe(spark, rows.schema)
        staging_dir.publish_as(target_path)
    return spark.read.schema(rows.schema).parquet(target_path)


def append_once_if_nonempty(rows: DataFrame, table: str, part: str) -> None:
    """Call ``append_once`` only if there are rows, to avoid accumulating empty partitions.

    Intended for DataFrames that are cheap to compute and often empty.
    """
    if not rows.isEmpty():
        append_once(rows, table, part)


def replace_partitions(rows: DataFrame, table: str, partition: str) -> None:
    """Overwrite the partitions present in ``rows``, leaving the others untouched."""
    writer = rows.write.partitionBy(partition).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(table)


def rewrite_partitions(rows: DataFrame, table: str, partition: str) -> None:
    """Overwrite partitions with rows derived from those same partitions.

    A crash during the overwrite would lose rows that exist nowhere else, so a complete copy is
    staged first. Call ``recover_staged_rewrites`` before reading the table for the next update.
    """
    spark = rows.sparkSession
    staging_dir = files.ScratchFolder(spark, f"{table}/_staged")
    replace_partitions(append_once(rows, staging_dir.path, "ready"), table, partition)
    files.create_json_atomically(spark, f"{staging_dir.path}/applied", True)
    staging_dir.discard()


def recover_staged_rewrites(spark: SparkSession, table: str, partition: str) -> None:
    """Apply any rewrites that a previous run staged but did not complete."""
    for name in files.list_folder(spark, f"{table}/_staged"):
        staging_path = f"{table}/_staged/{name}"
        entries = files.list_folder(spark, staging_path)
        if "part=ready" in entries and "applied" not in entries:
            replace_partitions(
                spark.read.parquet(f"{staging_path}/part=ready"), table, partition
            )
            files.create_json_atomically(spark, f"{staging_path}/applied", True)


def upsert(
    updates: DataFrame,
    table: str,
    key: str,
    merge_fn: Callable[[Column, Column], Column] = lambda old, new: new,
    buckets: int | None = None,
) -> None:
    """Upsert ``updates`` into a table. Both must have one row per key.

    ``merge_fn`` takes the existing and new rows for a key as structs and returns the row to keep.
    It must be idempotent for replays to be safe. The table is partitioned into hash buckets, and
    only buckets containing an updated key are read and rewritten. The first call fixes the bucket
    count; pass ``buckets`` if the table will grow well beyond its initial load.
    """
    spark = updates.sparkSession
    row_struct = F.struct(*updates.columns)

    def get_initial_bucket_count() -> int:
        parallelism = spark.sparkContext.defaultParallelism
        return buckets or max(parallelism, updates.count() // _ROWS_PER_BUCKET)

    recover_staged_rewrites(spark, table, "bucket")
    with cached(updates):
        num_buckets = files.get_or_create_json(
            spark, f"{table}/_buckets", get_initial_bucket_count
        )
        bucketed = updates.withColumn(
            "bucket", F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")
        )
        if not any(
            name.startswith("bucket=") for name in files.list_folder(spark, table)
        ):
            replace_partitions(
                bucketed.repartitionByRange("bucket", key), table, "bucket"
            )
            return
        affected_buckets = [
            bucket for (bucket,) in bucketed.select("bucket").distinct().collect()
        ]
        if not affected_buckets:
            return
        existing = read_output(spark, table, bucketed.schema).filter(
            F.col("bucket").isin(affected_buckets)
        )
        combined = existing.select(
            "bucket", key, row_struct.alias("stored")
        ).unionByName(
            bucketed.select("bucket", key, row_struct.alias("change")),
            allowMissingColumns=True,
        )
        old = F.first("stored", ignorenulls=True)
        new = F.first("change", ignorenulls=True)
        merged_row = (
            F.when(old.isNull(), new)
            .when(new.isNull(), old)
            .otherwise(merge_fn(old, new))
        )
        # Range partitioning writes few files per bucket but splits buckets too large for one task.
        grouped = combined.repartitionByRange("bucket", key).groupBy("bucket", key)
        merged = grouped.agg(merged_row.alias("row"))
        rewrite_partitions(merged.select("row.*", "bucket"), table, "bucket")


def null_safe_isin(name: str, values: Collection) -> Column:
    """Build an ``isin`` predicate that also matches nulls if ``values`` contains ``None``."""
    in_values = F.col(name).isin([value for value in values if value is not None])
    return in_values | F.col(name).isNull() if None in values else in_values
