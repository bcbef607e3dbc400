"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps DuckDB type names to Spark type names where they differ.
DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each dataset in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return _sort_rows(df.collect())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal ignoring order, with a 1e-9 relative tolerance for floats."""
    actual = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else _sort_rows(actual)
    )
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same schema and rows as `sql` run in DuckDB on `data_dir`."""
    with connect(data_dir) as connection:
        result = connection.execute(sql)
        duckdb_dtypes = [
            (name, str(dtype).lower()) for name, dtype, *_ in result.description
        ]
        expected_dtypes = [
            (name, DUCKDB_TO_SPARK_TYPES.get(dtype, dtype))
            for name, dtype in duckdb_dtypes
        ]
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(df, result.fetchall())


def check_and_drop_ids(fact_df: DataFrame) -> DataFrame:
    """Assert that the generated ids are unique and non-negative, then drop the id column."""
    ids = [row.songplay_id for row in fact_df.select("songplay_id").collect()]
    assert len(set(ids)) == len(ids) and min(ids, default=0) >= 0
    return fact_df.drop("songplay_id")


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    rows = df.select(F.spark_partition_id(), "*").collect()
    return list(Counter(row[0] for row in rows).values())


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return [
            non_floats,
            [value if isinstance(value, float) else math.inf for value in row],
        ]

    return sorted((tuple(row) for row in rows), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
