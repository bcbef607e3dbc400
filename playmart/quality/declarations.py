"""Validate data against table constraints: required columns, text lengths and primary keys."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.star import StagedStar, Star
from playmart.warehouse import Table
from playmart.warehouse.schema import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    USERS,
    get_max_byte_length,
)


def count_missing_values(star: StagedStar) -> DataFrame:
    """Count nulls in each required column of the candidate rows, in one pass per table.

    The time dimension is excluded because it is derived from non-null timestamps.
    """
    tables = (SONGPLAYS, USERS, SONGS, ARTISTS)
    return reduce(
        DataFrame.union, (_count_nulls(t, star.candidates(t)) for t in tables)
    )


def count_length_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count values over each string column's length limit in UTF-8 bytes, in one pass per table."""
    return reduce(
        DataFrame.union, (_check_text_lengths(name, df) for name, df in tables.items())
    )


def repeated_keys(
    star: Star, tables: tuple[Table, ...] = (USERS, SONGS, ARTISTS)
) -> DataFrame:
    """Return duplicate key values with their row counts."""
    return reduce(
        DataFrame.union,
        (_find_duplicate_keys(table, star.read(table)) for table in tables),
    )


def _count_nulls(table: Table, df: DataFrame) -> DataFrame:
    agg_exprs = [
        f"('{name}' AS column_name, count(*) AS candidate_rows,"
        f" count_if({name} IS NULL) AS null_rows)"
        for name in table.required
    ]
    return _aggregate_findings(table.name, df, agg_exprs)


def _check_text_lengths(table_name: str, df: DataFrame) -> DataFrame:
    agg_exprs = [
        f"('{name}' AS column_name, {get_max_byte_length(name)} AS limit_bytes,"
        f" count_if(octet_length({name}) > {get_max_byte_length(name)}) AS too_long_rows,"
        f" max(octet_length({name})) AS max_bytes)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return _aggregate_findings(table_name, df, agg_exprs)


def _aggregate_findings(
    table_name: str, df: DataFrame, agg_exprs: list[str]
) -> DataFrame:
    """Evaluate structs of aggregate expressions in one pass and return one row per struct."""
    aggregated_df = df.selectExpr(f"array({', '.join(agg_exprs)}) AS findings")
    return aggregated_df.select(
        F.lit(table_name).alias("table_name"), F.inline("findings")
    )


def _find_duplicate_keys(table: Table, df: DataFrame) -> DataFrame:
    duplicates = (
        df.groupBy(*table.key)
        .agg(F.count("*").alias("row_count"))
        .where("row_count > 1")
    )
    key_value = F.concat_ws(",", *table.key).alias("key_value")
    return duplicates.select(
        F.lit(table.name).alias("table_name"), key_value, "row_count"
    )
