"""Read JSON files from nested folders as text, tracking each record's source file and line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.operators.joins import broadcast_if_small
from playmart.session import create_file_stream_reader, materialize
from playmart.sources.field_map import field_map_from_file
from playmart.sources.records import Delivery

# About 200 MB of offsets, which covers 128 TB of logs at the default split size.
_MAX_BROADCAST_SPLITS = 1_000_000


def read_json_delivery(
    spark: SparkSession, log_folder: str, song_folder: str, field_map_file: str
) -> Delivery:
    """Build a `Delivery` from JSON folders and a mapping file. Sibling folders are never read."""
    return Delivery(
        log_lines=lambda: read_log_files(spark, log_folder),
        song_files=lambda: read_song_files(spark, song_folder),
        field_map=field_map_from_file(spark, field_map_file),
    )


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files under `folder`. See `with_line_positions` for the schema."""
    return with_line_positions(
        _with_splits(spark.read.text(folder, recursiveFileLookup=True))
    )


def stream_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of files under `folder`. Pass each micro-batch to `with_line_positions`."""
    return _with_splits(
        create_file_stream_reader(spark).text(folder, recursiveFileLookup=True)
    )


def with_line_positions(lines: DataFrame) -> DataFrame:
    """Add a provisional `line_no` to `file_path`, `split` and `line`. Call right after the scan.

    A large file is read by many tasks, so the numbers are only consecutive within a split.
    """
    return lines.withColumn("line_no", F.monotonically_increasing_id())


def resolve_line_numbers(lines: DataFrame, all_positions: DataFrame) -> DataFrame:
    """Replace the provisional `line_no` of `lines` with the 1-based line number in the file.

    `all_positions` holds the stored positions of every line. Each split is offset by the number
    of lines before it, which avoids shuffling the lines themselves.
    """
    splits = all_positions.groupBy("file_path", "split").agg(
        F.count("*").alias("size"), F.max("line_no").alias("last")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_path").orderBy("split"))
    offsets = materialize(
        splits.select(
            "file_path", "split", (last_line_no - F.col("last")).alias("shift")
        )
    )
    joined = lines.join(
        broadcast_if_small(offsets, _MAX_BROADCAST_SPLITS), ["file_path", "split"]
    )
    return joined.withColumn("line_no", F.expr("line_no + shift")).drop(
        "split", "shift"
    )


def read_song_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each small file under `folder` as a (file_path, body) row, many files per task."""
    text_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return text_df.select("_metadata.file_path", F.col("value").alias("body"))


def _with_splits(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start split", "value line"
    )
