"""Write Parquet files using a table's declared partitioning, bucketing and sort order."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.rows import sort_balanced, get_parallelism
from playmart.warehouse.table import Table

# Optional boolean partition column that routes rows failing validation to a separate directory.
ACCEPTED_COLUMN = "accepted"

_WRITE_SALTS = 4
# High enough that a hot bucket's salted keys rarely share a partition, even on a small cluster.
_MIN_SHUFFLE_PARTITIONS = 128


def bucket_id(column: str, buckets: int) -> Column:
    """Return the bucket ID that Spark assigns to each value of `column`."""
    return F.pmod(F.hash(column), F.lit(buckets))


def file_bucket_id() -> Column:
    """Return the bucket ID of each row's source file. Filtering on it prunes whole files."""
    return F.regexp_extract("_metadata.file_name", r"_(\d+)\.c\d+", 1).cast("int")


def find_oversized_buckets(
    df: DataFrame, buckets: int, skew_factor: float
) -> dict[int, float]:
    """Map each bucket with over `skew_factor` times an even share of the rows to its share."""
    row_counts = dict(df.groupBy(file_bucket_id()).count().collect())
    total_rows = sum(row_counts.values())
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    threshold = skew_factor * total_rows / max(buckets, parallelism)
    return {
        bucket: count / total_rows
        for bucket, count in sorted(row_counts.items())
        if count > threshold
    }


def is_skewed(df: DataFrame, buckets: int, table_bytes: int) -> bool:
    """Return whether any oversized bucket exceeds the AQE skewed partition size threshold."""
    spark = df.sparkSession
    threshold_setting = spark.conf.get(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    )
    threshold_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            threshold_setting
        )
    )
    if table_bytes <= threshold_bytes:
        return False
    shares = find_oversized_buckets(df, buckets, 2).values()
    return any(share * table_bytes > threshold_bytes for share in shares)


def repartition_for_write(table: Table, df: DataFrame, buckets: int) -> DataFrame:
    """Repartition `df` so that write tasks are balanced and each opens few files.

    A table with no bucketing, partitioning or sort order needs no shuffle: file splits and AQE
    shuffle partitions are already balanced.
    """
    sort_columns = [*get_partition_columns(table, df), *table.sort_by]
    if table.distribute_by:
        return _rebalance_with_salt(
            df, *table.partition_by, bucket_id(table.distribute_by, buckets)
        )
    if table.partition_by:
        return _rebalance_with_salt(df, *table.partition_by).sortWithinPartitions(
            *sort_columns
        )
    return sort_balanced(df, *sort_columns) if table.sort_by else df


def get_partition_columns(table: Table, df: DataFrame) -> list[str]:
    """Return the output partition columns: `ACCEPTED_COLUMN` if present, then the table's own."""
    return [
        name for name in (ACCEPTED_COLUMN, *table.partition_by) if name in df.columns
    ]


def write_files(
    table: Table, df: DataFrame, path: str, buckets: int, first_id: int
) -> None:
    """Write `df` to a new directory at `path`, generating IDs from `first_id` if it has none."""
    output_df = repartition_for_write(table, df, buckets)
    if table.identity and table.identity not in df.columns:
        # IDs are generated in the write task, so a retry replaces the IDs and files together.
        generated_id = F.monotonically_increasing_id() + first_id
        output_df = output_df.select(generated_id.alias(table.identity), "*")
    writer = output_df.write.format("parquet").option("path", path)
    if partition_columns := get_partition_columns(table, df):
        writer = writer.partitionBy(*partition_columns)
    if not table.distribute_by:
        writer.save()
        return
    # Bucketed writes require a catalog table. Dropping an external table keeps its files.
    temp_table_name = f"playmart_write_{uuid.uuid4().hex}"
    sort_columns = table.sort_by or [table.distribute_by]
    writer.bucketBy(buckets, table.distribute_by).sortBy(*sort_columns).saveAsTable(
        temp_table_name
    )
    df.sparkSession.sql(f"DROP TABLE {temp_table_name}")


def _rebalance_with_salt(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Salt each bucket or partition key so that a hot key is spread over several write tasks.

    AQE then coalesces small shuffle partitions and splits large ones based on their runtime size.
    """
    salted_key = F.hash(*keys, F.spark_partition_id() % _WRITE_SALTS)
    num_partitions = max(get_parallelism(df.sparkSession), _MIN_SHUFFLE_PARTITIONS)
    return (
        df.withColumn("_lane", salted_key)
        .hint("rebalance", num_partitions, "_lane")
        .drop("_lane")
    )
