"""Spark SQL access to warehouse tables, for analysts."""

from pyspark.sql import DataFrame

from playmart.warehouse.store import Warehouse


def register_views(warehouse: Warehouse) -> None:
    """Register each table's current snapshot as a temporary view with the same name."""
    for name, table in warehouse.tables().items():
        warehouse.read_for_join(table).createOrReplaceTempView(name)


def run_sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a Spark SQL query against the warehouse tables and return the result."""
    register_views(warehouse)
    return warehouse.spark.sql(statement)
