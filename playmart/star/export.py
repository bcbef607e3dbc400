"""Export the fact table as Parquet partitioned by year and month, for tools outside Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.files import FileSystem
from playmart.operators.rows import repeat_rows
from playmart.session import materialize
from playmart.warehouse import Table
from playmart.warehouse.layout import repartition_for_write
from playmart.warehouse.schema import SONGPLAYS

MONTHLY_EXPORT = Table(
    "songplays_by_month",
    {**SONGPLAYS.given_columns, "year": "int", "month": "int"},
    partition_by=["year", "month"],
    sort_by=["start_time"],
)

_own_exports: set[str] = set()


def export_by_month(songplays: DataFrame, folder: str) -> None:
    """Idempotently export the fact rows to `folder` as plain Parquet under `year=/month=`.

    An export created by this run is overwritten. Files from another run are never deleted: only
    the missing rows are appended. If that export contains rows no longer in the fact table,
    FileExistsError is raised, listing the partitions to remove first.
    """
    spark = songplays.sparkSession
    plays = songplays.withColumns(
        {"year": F.year("start_time"), "month": F.month("start_time")}
    )
    export_df = MONTHLY_EXPORT.conform(plays)
    mode = "overwrite"
    if not FileSystem(spark, folder).exists(folder):
        _own_exports.add(folder)
    elif folder not in _own_exports:
        export_df = _find_missing_rows(export_df, _read_export(spark, folder), folder)
        mode = "append"
    writer = repartition_for_write(MONTHLY_EXPORT, export_df, buckets=0).write.mode(
        mode
    )
    writer.option("partitionOverwriteMode", "static").partitionBy(
        "year", "month"
    ).parquet(folder)


def build_export_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one summary row per monthly partition, computed from the exported files."""
    by_month = _read_export(spark, folder).groupBy("year", "month")
    return by_month.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("listeners"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def _read_export(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MONTHLY_EXPORT.ddl).parquet(folder)


def _find_missing_rows(
    expected: DataFrame, exported: DataFrame, folder: str
) -> DataFrame:
    signed = expected.selectExpr("*", "1 AS sign").union(exported.selectExpr("*", "-1"))
    net_counts = signed.groupBy(*expected.columns).agg(F.sum("sign").alias("lacking"))
    diff = materialize(net_counts.where("lacking != 0"))
    if (
        stale_months := diff.where("lacking < 0")
        .select("year", "month")
        .distinct()
        .collect()
    ):
        paths = ", ".join(
            f"{folder}/year={year}/month={month}"
            for year, month in sorted(stale_months)
        )
        raise FileExistsError(
            f"an earlier export holds rows that are gone; remove {paths}"
        )
    return repeat_rows(diff, "lacking", "copy").drop("copy")
