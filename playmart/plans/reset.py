"""Reset a warehouse to seven empty tables."""

from playmart.warehouse import Warehouse
from playmart.warehouse.schema import ALL_TABLES


def reset(warehouse: Warehouse) -> None:
    """Drop the staging and star schema tables if they exist, then recreate them empty.

    Each drop and create is committed separately. Other tables are unaffected.
    """
    for table in ALL_TABLES:
        warehouse.drop(table)
    for table in ALL_TABLES:
        warehouse.create(table)
