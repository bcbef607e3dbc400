"""Load star tables under the strict policy: any null in a required column fails the insert."""

from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import all_not_null
from playmart.plans.census import lookup_by_table_name, count_rows_by_table, stored_rows
from playmart.plans.staging import LoadError
from playmart.star import StagedStar
from playmart.warehouse import Draft, Table, Warehouse
from playmart.warehouse.schema import STAR_TABLES


def write_strict_draft(warehouse: Warehouse, table: Table, df: DataFrame) -> Draft:
    """Write `df` as a draft, or raise `LoadError` before writing if a required value is null."""
    violation_count = _count_violations(table, df).first().violating_rows
    if violation_count:
        raise LoadError(
            table, f"{violation_count} rows lack {' or '.join(table.required)}"
        )
    return warehouse.draft(table, df)


def insert_until_failure(warehouse: Warehouse, star: StagedStar) -> DataFrame:
    """Load the star tables in order, stopping at the first with a null in a required column.

    Returns one row per table with its candidate, violating and stored row counts, and a `status`
    of 'loaded', 'failed' or 'skipped'. Skipped tables are audited too, so a single run reports
    every violation that needs fixing.
    """
    audits = reduce(
        DataFrame.union, (_count_violations(t, star.candidates(t)) for t in STAR_TABLES)
    ).collect()
    candidate_counts = {audit.table_name: audit.candidate_rows for audit in audits}
    violation_counts = {audit.table_name: audit.violating_rows for audit in audits}
    tables_to_load = list(
        takewhile(lambda table: not violation_counts[table.name], STAR_TABLES)
    )
    warehouse.append_all(*((table, star.candidates(table)) for table in tables_to_load))

    statuses = {
        table.name: "loaded" if table in tables_to_load else "skipped"
        for table in STAR_TABLES
    }
    if len(tables_to_load) < len(STAR_TABLES):
        statuses[STAR_TABLES[len(tables_to_load)].name] = "failed"
    return count_rows_by_table(stored_rows=stored_rows(warehouse, STAR_TABLES)).select(
        "table_name",
        lookup_by_table_name(candidate_counts).cast("bigint").alias("candidate_rows"),
        lookup_by_table_name(violation_counts).cast("bigint").alias("violating_rows"),
        lookup_by_table_name(statuses).alias("status"),
        "stored_rows",
    )


def _count_violations(table: Table, df: DataFrame) -> DataFrame:
    return df.select(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("candidate_rows"),
        F.count_if(~all_not_null(*table.required)).alias("violating_rows"),
    )
