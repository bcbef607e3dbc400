"""Enforce NOT NULL constraints on write, since Parquet accepts nulls in any column."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import all_not_null
from playmart.warehouse.store import Draft, Warehouse
from playmart.warehouse.table import Table


def filter_complete_rows(table: Table, df: DataFrame) -> DataFrame:
    """Return the rows with no nulls in the required columns of `table`."""
    return df.where(all_not_null(*table.required))


def filter_incomplete_rows(table: Table, df: DataFrame) -> DataFrame:
    """Return the rows with a null required column, naming the first one in `missing_column`."""
    null_column_names = [F.when(F.col(name).isNull(), name) for name in table.required]
    return df.where(~all_not_null(*table.required)).withColumn(
        "missing_column", F.coalesce(*null_column_names)
    )


def with_load_id(table: Table) -> Table:
    """Extend a quarantine table's schema with `load_id`, the load that rejected each row."""
    return replace(table, columns={**table.columns, "load_id": "string"})


def write_quarantine_draft(
    warehouse: Warehouse, table: Table, df: DataFrame, load_id: str | None
) -> Draft:
    return warehouse.draft(
        with_load_id(table), df.withColumn("load_id", F.lit(load_id))
    )


def write_validated_drafts(
    warehouse: Warehouse, table: Table, df: DataFrame, load_id: str | None = None
) -> list[Draft]:
    """Write uncommitted drafts in one pass: valid rows for `table`, the rest for its quarantine.

    The draft for `table` is returned last, so that its commit marks the whole step as complete.
    """
    draft = warehouse.draft(
        table, table.conform(df), accept=all_not_null(*table.required)
    )
    if draft.refused is None:
        return [draft]
    rejected = filter_incomplete_rows(table, draft.refused)
    return [
        write_quarantine_draft(warehouse, table.quarantine, rejected, load_id),
        draft,
    ]


def append_validated(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    """Append valid rows to `table` and invalid rows to its quarantine table."""
    if not warehouse.already_wrote(table):
        warehouse.create(table.quarantine)
        warehouse.publish(*write_validated_drafts(warehouse, table, df))
