"""Row counts per table, for the reports that follow a reset or a load."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.plans.staging import LOAD_REJECTS
from playmart.warehouse import MissingTableError, Table, Warehouse
from playmart.warehouse.constraints import with_load_id
from playmart.warehouse.schema import (
    ALL_TABLES,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
)

RowsByTable = Mapping[str, DataFrame]


def count_rows_by_table(**metrics: RowsByTable) -> DataFrame:
    """Return one row per `table_name`, with a row count column for each keyword argument.

    A count is null for tables missing from that argument.
    """
    tagged_dfs = []
    count_exprs = defaultdict(lambda: dict.fromkeys(metrics, "bigint(NULL)"))
    for metric, dfs_by_table in metrics.items():
        for name, df in dfs_by_table.items():
            count_exprs[name][metric] = f"count_if(tally = {len(tagged_dfs)})"
            tagged_dfs.append(df.selectExpr(f"{len(tagged_dfs)} AS tally"))
    stack_args = ", ".join(
        f"'{name}', {', '.join(exprs.values())}" for name, exprs in count_exprs.items()
    )
    counts_df = reduce(DataFrame.union, tagged_dfs).selectExpr(
        f"stack({len(count_exprs)}, {stack_args})"
    )
    return counts_df.toDF("table_name", *metrics)


def lookup_by_table_name(mapping: Mapping[str, str | int]) -> Column:
    """Return a column that looks up each row's `table_name` in `mapping`."""
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[
        F.col("table_name")
    ]


def stored_rows(
    warehouse: Warehouse, tables: Sequence[Table] = ALL_TABLES
) -> RowsByTable:
    """Return the current snapshot of each table."""
    return {table.name: warehouse.read(table) for table in tables}


def distinct_keys(warehouse: Warehouse) -> RowsByTable:
    """Return the distinct key values of each star schema table."""
    return {t.name: warehouse.read(t).select(*t.key).distinct() for t in STAR_TABLES}


def rejected_rows(warehouse: Warehouse, load_id: str) -> RowsByTable:
    """Return the invalid records and quarantined rows of one load, by target table."""

    def read_for_load(table: Table) -> DataFrame:
        return warehouse.read_or_empty(with_load_id(table)).where(
            F.col("load_id") == load_id
        )

    return {
        STAGING_EVENTS.name: read_for_load(LOAD_REJECTS).where("source = 'events'"),
        STAGING_SONGS.name: read_for_load(LOAD_REJECTS).where("source = 'songs'"),
        **{table.name: read_for_load(table.quarantine) for table in STAR_TABLES},
    }


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count and declared metadata of every table in the warehouse."""
    tables = list(warehouse.tables().values())
    if not tables:
        raise MissingTableError(f"no tables in {warehouse.location}")

    def format_column_list(attribute: str) -> Column:
        return lookup_by_table_name(
            {table.name: ",".join(getattr(table, attribute)) for table in tables}
        )

    return count_rows_by_table(row_count=stored_rows(warehouse, tables)).withColumns(
        {
            "key": format_column_list("key"),
            "required": format_column_list("required"),
            "distribution": lookup_by_table_name(
                {table.name: table.distribution for table in tables}
            ),
            "sort_order": format_column_list("sort_by"),
            "column_names": format_column_list("columns"),
        }
    )


def build_load_report(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Report each table's load order, row and distinct key counts, and rejects for `load_id`."""
    metrics = {
        "stored_rows": stored_rows(warehouse),
        "rejected_rows": rejected_rows(warehouse, load_id),
        "distinct_keys": distinct_keys(warehouse),
    }
    load_order = lookup_by_table_name(
        {table.name: position for position, table in enumerate(ALL_TABLES, start=1)}
    )
    return count_rows_by_table(**metrics).select(
        "table_name", load_order.alias("load_order"), *metrics
    )
