"""Corpus tables, and the column expressions and joins shared by the operators.

A corpus directory stores each table as `<name>.parquet`:

    documents   doc_id, text, lang, source, n_chars
    labels      doc_id, quality, toxic (0 or 1, for a subset of the documents)
    embeddings  vec_id, embedding, label
    pages       page_id, url, html
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.joins import broadcast_if_small

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"

# Maximum number of keys to broadcast in order to avoid shuffling the document text.
BROADCAST_KEYS_SETTING = "spark.playmart.maxBroadcastKeys"
DEFAULT_MAX_BROADCAST_KEYS = 1_000_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(f"[^{WHITESPACE_CHARS}]+")).cast(
        "bigint"
    )


def content_hash(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256 as a shuffle key. Null hashes as empty."""
    return F.unhex(F.substring(F.sha2(null_to_empty(text), 256), 1, 32))


def semi_join_keys(
    df: DataFrame, keys: Sequence[Column], keys_df: DataFrame
) -> DataFrame:
    """Keep rows whose `keys` are in the narrow, materialized `keys_df`. Matching is null-safe."""
    return _filter_by_keys(df, keys, keys_df, "left_semi")


def anti_join_keys(
    df: DataFrame, keys: Sequence[Column], keys_df: DataFrame
) -> DataFrame:
    """Keep rows whose `keys` are not in `keys_df`. This is the complement of `semi_join_keys`."""
    return _filter_by_keys(df, keys, keys_df, "left_anti")


def _filter_by_keys(
    df: DataFrame, keys: Sequence[Column], keys_df: DataFrame, how: str
) -> DataFrame:
    max_keys = df.sparkSession.conf.get(
        BROADCAST_KEYS_SETTING, str(DEFAULT_MAX_BROADCAST_KEYS)
    )
    keys_df = broadcast_if_small(keys_df.toDF(*keys_df.columns), int(max_keys))
    conditions = [
        key.eqNullSafe(keys_df[name])
        for key, name in zip(keys, keys_df.columns, strict=True)
    ]
    return df.join(keys_df, conditions, how)


def nest_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all columns in a `row` struct so their names can't collide with `extra_cols`."""
    aliased = [column.alias(name) for name, column in extra_cols.items()]
    return df.select(F.struct("*").alias("row"), *aliased)


def unnest_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `result_cols`, replacing fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(F.col("row")[name].alias(name) for name in names), *result_cols)
