"""Helpers for repartitioning, replicating, sorting and numbering rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.session import checkpoint_df, materialize


def create_labels_df(
    spark: SparkSession, output_col: str, values: Sequence[str]
) -> DataFrame:
    """Create one row per value, for reports that must include labels with a zero count."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(output_col)
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or the number of cores if greater."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition `df` across all cores before a step that is expensive for its input size.

    The explicit partition count prevents adaptive query execution from coalescing the partitions.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file scan evenly across the cores before expensive per-row work.

    A large scan already has many equally sized splits, and is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    has_few_splits = df.rdd.getNumPartitions() < 2 * num_cores
    return df.repartition(num_cores, *keys) if has_few_splits else df


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, chunk_rows: int = 10_000
) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 0 in `index_col`.

    Copies are generated in chunks across tasks, so a large count doesn't cause skew.
    """
    chunk_starts = F.sequence(
        F.lit(0).cast("bigint"), F.col(count_col) - 1, F.lit(chunk_rows)
    )
    chunks = df.where(F.col(count_col) > 0).withColumn(
        "_start", F.explode(chunk_starts)
    )
    chunk_end = F.least(F.col("_start") + chunk_rows, F.col(count_col)) - 1
    return (
        spread(chunks, *chunks.columns)
        .withColumn(index_col, F.explode(F.sequence("_start", chunk_end)))
        .drop("_start", count_col)
    )


def repeat_rows_sorted(
    df: DataFrame, count_col: str, order_by: Sequence[str], batch_size: int = 16
) -> DataFrame:
    """Repeat each row `count_col` times (which must be at least 1) and sort by `order_by`.

    Copies are sorted as small batches and exploded afterwards. A row with a very large count
    produces many batches, which can span several partitions.
    """
    df = checkpoint_df(df)
    num_copies = F.col(count_col)
    multi_batch = df.where(num_copies > batch_size).withColumn(
        "_bundles", F.ceil(num_copies / batch_size)
    )
    single_batch = df.where(num_copies <= batch_size).withColumn("_bundle", F.lit(0))
    batches = repeat_rows(multi_batch, "_bundles", "_bundle").unionByName(single_batch)
    partitioned = batches.repartitionByRange(
        get_parallelism(df.sparkSession), *order_by, "_bundle"
    )
    copies_in_batch = F.least(
        num_copies - F.col("_bundle") * batch_size, F.lit(batch_size)
    )
    exploded = F.explode(F.array_repeat(F.lit(True), copies_in_batch.cast("int")))
    return (
        partitioned.sortWithinPartitions(*order_by)
        .withColumn("_bundle", exploded)
        .drop("_bundle", count_col)
    )


def sort_balanced(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort globally, allowing a long run of equal keys to span several partitions.

    Ties are broken by source partition ID. Unlike a random salt, it is stable across task retries,
    so a retry neither drops nor duplicates rows.
    """
    salted = df.withColumn("_origin", F.spark_partition_id())
    return salted.orderBy(*order_by, "_origin").drop("_origin")


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number rows from 0 to n-1 by `order_by`, without moving them to a single partition.

    Each sorted partition is numbered locally and offset by the row count of preceding partitions.
    The sorted data is checkpointed first, since recomputation could change partition boundaries.
    """
    position_cols = {
        "_part": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint_df(sort_balanced(df, *order_by).withColumns(position_cols))
    # One row per shuffle partition, regardless of data size.
    partition_stats = sorted_df.groupBy("_part").agg(
        F.count("*").alias("size"), F.min("_place").alias("first")
    )
    rows_before = F.sum("size").over(Window.orderBy("_part")) - F.col("size")
    offsets = partition_stats.select(
        "_part", (rows_before - F.col("first")).alias("_shift")
    )
    row_number = (F.col("_place") + F.col("_shift")).alias(output_col)
    return sorted_df.join(F.broadcast(offsets), "_part").select(row_number, *df.columns)


def with_unique_ids(df: DataFrame, output_col: str) -> DataFrame:
    """Add a 64-bit surrogate key, materialized for stability, so later shuffles avoid strings."""
    return materialize(df.withColumn(output_col, F.monotonically_increasing_id()))


def top_n(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first `limit` rows by `order_by`, with a 1-based `position`."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).withColumn("position", position)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `position`.

    Spark pushes a limit of up to 1000 below the shuffle, so a hot group shuffles only `limit`
    rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= limit)
