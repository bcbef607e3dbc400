"""Profile deliveries before loading: column statistics, JSON keys, late data and duplicates."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import date_of
from playmart.functions.strict_json import with_json_map
from playmart.functions.values import fingerprint, sum_where
from playmart.operators.rows import ensure_parallelism, create_labels_df
from playmart.sources.field_map import FieldMap
from playmart.warehouse.schema import STAGING_EVENTS

# Maps Spark variant type names to JSON types. All other types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's null, empty-string, exact distinct and most-frequent-value counts."""
    return reduce(DataFrame.union, (_profile(name, df) for name, df in tables.items()))


def profile_json_keys(log_lines: DataFrame, field_map: FieldMap) -> DataFrame:
    """List each top-level key and JSON type in the well-formed lines, and whether it is mapped.

    The load silently drops keys that are not `mapped`, for example when a new app version
    changes a key's spelling.
    """
    lines = ensure_parallelism(log_lines, "file_path", "line_no")
    fields = with_json_map(lines, "line").select("file_path", F.explode("fields"))
    spark_type = F.substring_index(F.schema_of_variant("value"), "<", 1)
    json_type = F.when(F.col("value").isNull(), "null")
    for spark_name, json_name in _JSON_TYPES.items():
        json_type = json_type.when(spark_type == spark_name, json_name)
    json_type = json_type.otherwise("number").alias("json_type")
    counts_per_file = fields.groupBy(
        F.col("key").alias("json_key"), json_type, "file_path"
    ).count()
    key_stats = counts_per_file.groupBy("json_key", "json_type").agg(
        F.sum("count").alias("line_count"),
        F.count("*").alias("file_count"),
        F.min("file_path").alias("first_file"),
    )
    return key_stats.withColumn("mapped", F.col("json_key").isin(*field_map.values()))


def audit_by_day(events: DataFrame) -> DataFrame:
    """Count undated, late-arriving, first-seen and duplicate events for each `file_date`."""
    delay_days = F.datediff("file_date", date_of("ts"))
    daily_stats = events.groupBy("file_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(delay_days.isNull()).alias("undated_rows"),
        F.count_if(delay_days > 0).alias("late_rows"),
        F.max(delay_days).alias("max_delay_days"),
    )
    by_fingerprint = events.groupBy(*fingerprint(STAGING_EVENTS.columns))
    first_seen = by_fingerprint.agg(F.min("file_date").alias("file_date"))
    new_event_counts = first_seen.groupBy("file_date").agg(
        F.count("*").alias("new_events")
    )
    audit_df = daily_stats.join(new_event_counts, "file_date", "left").fillna(
        {"new_events": 0}
    )
    return audit_df.withColumn(
        "repeated_rows", F.col("row_count") - F.col("new_events")
    )


def _profile(table_name: str, df: DataFrame) -> DataFrame:
    """Profile a table, computing value counts for all columns in one scan and one shuffle."""
    stack_args = ", ".join(
        f"'{name}', {_typed_value_slots_sql(name, dtype)}" for name, dtype in df.dtypes
    )
    stacked_df = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, text, whole, fractional)"
    )
    is_not_null = F.expr(
        "text IS NOT NULL OR whole IS NOT NULL OR fractional IS NOT NULL"
    )
    value_counts = stacked_df.groupBy(*stacked_df.columns).count()
    profiles = value_counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        sum_where(~is_not_null, "count").alias("null_count"),
        sum_where(F.col("text") == "", "count").alias("empty_count"),
        F.count_if(is_not_null).alias("distinct_count"),
        F.max(F.when(is_not_null, F.col("count"))).alias("top_count"),
    )
    column_names_df = create_labels_df(df.sparkSession, "column_name", df.columns)
    all_profiles = column_names_df.join(profiles, "column_name", "left").fillna(0)
    return all_profiles.select(F.lit(table_name).alias("table_name"), "*")


def _typed_value_slots_sql(name: str, dtype: str) -> str:
    """Return string, bigint and double SQL expressions, with the value in the one for its type.

    The other two are null. This avoids casting numbers to strings.
    """
    if dtype in ("tinyint", "smallint", "int", "bigint"):
        return f"string(NULL), bigint(`{name}`), double(NULL)"
    if dtype in ("float", "double"):
        return f"string(NULL), bigint(NULL), double(`{name}`)"
    return f"string(`{name}`), bigint(NULL), double(NULL)"
