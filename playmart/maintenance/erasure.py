"""Delete the plays and personal data of users who closed their account."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import is_account_closure
from playmart.operators.joins import lookup_join
from playmart.session import materialize
from playmart.warehouse import Table, Warehouse
from playmart.warehouse.merging import delete_rows
from playmart.warehouse.schema import SONGPLAYS, USERS

log = logging.getLogger(__name__)

ERASURES = Table(
    "erasures",
    {"user_id": "bigint", "plays_deleted": "bigint", "user_rows_deleted": "bigint"},
)


def find_closed_accounts(events: DataFrame) -> DataFrame:
    """Return each distinct `user_id` that has an account closure event."""
    return events.where(is_account_closure()).selectExpr("userid AS user_id").distinct()


def exclude_erased_users(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Filter erased users out of `df`, so that late-arriving events don't reinsert them."""
    user_id_column = _find_user_id_column(df.columns)
    if not user_id_column or not warehouse.is_filled(ERASURES):
        return df
    erased_users = warehouse.read(ERASURES).select(
        F.col("user_id").alias(user_id_column)
    )
    return lookup_join(df, erased_users, [user_id_column], "left_anti").select(
        *df.columns
    )


def erase_users(warehouse: Warehouse, accounts: DataFrame) -> list[str]:
    """Delete the rows of `accounts` from every table with a user id. Other rows keep their ids.

    An audit record is first written to `ERASURES` for each account without one, so retrying an
    interrupted run still reports the full counts. Only folders containing an account are rewritten.
    Returns the orphaned folders from earlier runs, which may still contain erased rows: the
    erasure is complete once an operator or a retention policy has removed them.
    """
    accounts = materialize(accounts.select("user_id").dropna().distinct())
    audit_records = accounts.join(
        warehouse.read_or_empty(ERASURES), "user_id", "left_anti"
    )
    for table, count_column in (
        (SONGPLAYS, "plays_deleted"),
        (USERS, "user_rows_deleted"),
    ):
        counts = (
            warehouse.read_or_empty(table)
            .groupBy("user_id")
            .agg(F.count("*").alias(count_column))
        )
        audit_records = audit_records.join(counts, "user_id", "left").fillna(
            {count_column: 0}
        )
    warehouse.append(ERASURES, audit_records)

    orphaned_folders = []
    for table in warehouse.tables().values():
        user_id_column = _find_user_id_column(table.columns)
        if user_id_column and table.name != ERASURES.name:
            delete_rows(warehouse, table, accounts.toDF(user_id_column))
            warehouse.purge(table)
            orphaned_folders += warehouse.unused_folders(table)
    for folder in orphaned_folders:
        log.warning("%s is unused and may hold erased rows; remove it", folder)
    return orphaned_folders


def _find_user_id_column(columns: Collection[str]) -> str | None:
    return next((name for name in ("user_id", "userid") if name in columns), None)
